"""Exact set-similarity self-join with prefix filtering.

Two sets with Jaccard similarity at least ``t`` must share one of the first
``|s| - ceil(t * |s|) + 1`` elements of each set when every set is sorted by one
global order. Ordering elements rarest first keeps those prefixes made of rare
elements, so the candidate join on (block, prefix element) stays small even when
some element is everywhere. Candidates are then verified exactly, so the result
is exact: no qualifying pair is lost and none is invented.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendorvault.operators.numbering import number_rows

BROADCAST_TOKENS = 1_000_000  # up to so many different tokens, their numbers go to every task


def jaccard_self_join(items: DataFrame, block: list[str], item: str, tokens: str, threshold: float) -> DataFrame:
    """Pairs of items in the same block whose token sets have Jaccard >= ``threshold``.

    ``items`` has the block columns, an ``item`` id and a ``tokens`` array of
    distinct tokens; an item may have several rows (several token sets), and a
    pair then scores with its best combination. Returns ``item_a < item_b`` with
    their ``similarity``, one row per pair.

    Copies (one token set in one block, held by many items) are searched once:
    the candidate join and the exact check run over distinct sets, and only the
    final pairs are expanded back to the items that hold each set.
    """
    sized = items.select(*block, item, tokens).filter(F.size(tokens) > 0)
    # a set is named by its smallest holder and its rank among that item's sets
    reps = sized.groupBy(*block, tokens).agg(F.min(item).alias("_min"))
    rank = F.dense_rank().over(Window.partitionBy("_min").orderBy(*block, tokens))
    reps = reps.withColumn("_r", rank)
    members = sized.join(reps, [*block, tokens]).select(F.struct("_min", "_r").alias("_set"), F.col(item).alias("_item"))
    set_pairs = _similar_sets(reps, block, tokens, _numbered_tokens(sized, tokens), threshold)

    across = (
        set_pairs.join(members.select(F.col("_set").alias("_set_a"), F.col("_item").alias("_ia")), "_set_a")
        .join(members.select(F.col("_set").alias("_set_b"), F.col("_item").alias("_ib")), "_set_b")
        .select(F.least("_ia", "_ib").alias("item_a"), F.greatest("_ia", "_ib").alias("item_b"), "similarity")
    )
    copy_a = members.select("_set", F.col("_item").alias("item_a"))
    copy_b = members.select("_set", F.col("_item").alias("item_b"))
    within = copy_a.join(copy_b, "_set").filter(F.col("item_a") < F.col("item_b")).select(
        "item_a", "item_b", F.lit(1.0).alias("similarity")
    )
    pairs = across.unionByName(within).filter(F.col("item_a") != F.col("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(F.max("similarity").alias("similarity"))


def _numbered_tokens(items: DataFrame, tokens: str) -> DataFrame:
    """Every token with a number of its own, the rarest first."""
    freq = items.select(F.explode(tokens).alias("_text")).groupBy("_text").agg(F.count(F.lit(1)).alias("_freq"))
    numbered = number_rows(freq.filter(F.col("_text").isNotNull()), ["_freq", "_text"], key="_tok").select("_text", "_tok")
    return F.broadcast(numbered) if numbered.count() <= BROADCAST_TOKENS else numbered


def _similar_sets(sets: DataFrame, block: list[str], tokens: str, numbered: DataFrame, threshold: float) -> DataFrame:
    """``_set_a, _set_b`` pairs of distinct sets in one block with Jaccard >= ``threshold``.

    Each prefix row brings its whole set along, as short numbers, so a candidate is checked where it is
    found: what moves between tasks grows with the sets, not with the candidates.
    """
    listed = sets.select(*block, "_min", "_r", F.explode(tokens).alias("_text")).join(numbered, "_text")
    # the sets lie together by their smallest holder already, so gathering their numbers moves nothing
    ordered = listed.groupBy(*block, "_min", "_r").agg(F.array_sort(F.collect_list("_tok")).alias("_tokens"))
    # prefix length per set: size - ceil(t * size) + 1, computed with a tiny epsilon against float error
    eps = 1e-9
    size = F.size("_tokens")
    prefix_len = size - F.ceil(size * F.lit(threshold) - F.lit(eps)) + 1
    prefixes = ordered.select(*block, F.struct("_min", "_r").alias("_set"), "_tokens", F.explode(F.slice("_tokens", 1, prefix_len.cast("int"))).alias("_tok"))
    a = prefixes.select(*block, "_tok", F.col("_set").alias("_set_a"), F.col("_tokens").alias("_ta"))
    b = prefixes.select(*block, "_tok", F.col("_set").alias("_set_b"), F.col("_tokens").alias("_tb"))
    near_size = F.least(F.size("_ta"), F.size("_tb")) >= F.greatest(F.size("_ta"), F.size("_tb")) * F.lit(threshold) - F.lit(eps)
    candidates = a.join(b, [*block, "_tok"]).filter((F.col("_set_a") < F.col("_set_b")) & near_size)
    shared = F.size(F.array_intersect("_ta", "_tb"))
    similarity = shared / (F.size("_ta") + F.size("_tb") - shared)
    scored = candidates.select("_set_a", "_set_b", similarity.alias("similarity"))
    return scored.filter(F.col("similarity") >= F.lit(threshold) - F.lit(eps)).distinct()
