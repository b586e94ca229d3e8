"""Price how far the word use of each source departs from other sources of its language.

Counts of a language's terms are dealt over shards by a hash of the term. In a shard every source
has a segment tree over the term numbers, and all trees share one store of nodes in which equal
count subtrees are one node. Two trees are compared by walking them together from the root: at each
level equal pairs of nodes are merged and only their number goes on, so each is priced once.

Every amount is a whole number; nothing is rounded but by the stated floors.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendorvault.llm.record_batches import record_batch
from vendorvault.session import scratch_path

LEAST_DOCUMENTS = 3  # of a language that hold a term
TOP_TERMS = 200
SCALE_STEPS = 3  # shares are counted in parts of 1000 ** 3
SHARD_COUNTS = 400_000  # counts that a task holds at once, about
HELD_TERMS = 300_000
# ASCII letters and all bytes of other characters make terms; capitals become small.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 else 32 for c in range(256))
_COUNT_SQL = "lang string, source string, term string, n long, documents long"


def split_terms(text: bytes) -> list[bytes]:
    return text.translate(_TERM_BYTES).split()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents with it, per language and source; copies add up before the shuffle."""
    counts: dict[tuple[str, str], dict[bytes, list[int]]] = {}
    held = 0

    def rows() -> pa.RecordBatch:
        return record_batch([(*group, term, n, documents) for group, terms in counts.items() for term, (n, documents) in terms.items()], _COUNT_SQL)

    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
            terms = counts.setdefault((lang, source), {})
            held -= len(terms)
            for word, n in Counter(split_terms(text.as_py())).items():
                entry = terms.get(word)
                if entry is None:
                    terms[word] = [n, 1]
                else:
                    entry[0] += n
                    entry[1] += 1
            held += len(terms)
            if held > HELD_TERMS:
                yield rows()
                counts, held = {}, 0
    yield rows()


def share(count: np.ndarray | int, total: int) -> np.ndarray:
    """``1 + floor(10^9 * (count + 1) / total)``, by long division so that no product overflows."""
    rest, total = np.asarray(count, np.int64) + 1, max(total, 1)
    found, rest = rest // total, rest % total
    for _ in range(SCALE_STEPS):
        found, rest = found * 1000 + rest * 1000 // total, rest * 1000 % total
    return found + 1


class CountTrees:
    """Segment trees over one range of terms, one for each source, with equal subtrees stored once.

    ``owner``, ``term`` and ``count`` list the counts above zero. ``levels`` holds the two children of
    each node from the leaves' parents up; node 0 of each level covers terms without occurrences.
    """

    def __init__(self, sources: int, terms: int, owner: np.ndarray, term: np.ndarray, count: np.ndarray):
        self.terms, self.levels = terms, []
        self.counts, node = np.unique(np.append(count, 0), return_inverse=True)
        node, place = node[:-1], term
        order = np.lexsort((place, owner))
        owner, place, node = owner[order], place[order], node[order]
        while (1 << len(self.levels)) < terms:
            parent = place >> 1
            begins = np.append(True, (owner[1:] != owner[:-1]) | (parent[1:] != parent[:-1]))[: len(owner)]
            first, slot = np.flatnonzero(begins), np.cumsum(begins) - 1
            children = np.zeros((2, len(first)), np.int64)
            children[place & 1, slot] = node
            keys, node = np.unique(np.append(children[0] << 32 | children[1], 0), return_inverse=True)
            node, owner, place = node[:-1], owner[first], parent[first]
            self.levels.append((keys >> 32, keys & 0xFFFFFFFF))
        self.roots = np.zeros(sources, np.int64)
        self.roots[owner] = node

    def leaf_pairs(self, one: int, other: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each distinct pair of counts that two sources have for a term, and for how many terms."""
        a, b, times = self.roots[[one]], self.roots[[other]], np.ones(1, np.int64)
        for left, right in reversed(self.levels):
            pairs = np.concatenate([left[a] << 32 | left[b], right[a] << 32 | right[b]])
            order = np.argsort(pairs)
            pairs, times = pairs[order], np.concatenate([times, times])[order]
            first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
            times = np.add.reduceat(times, first)
            a, b = pairs[first] >> 32, pairs[first] & 0xFFFFFFFF
        a, b = self.counts[a], self.counts[b]
        times = times - ((a == 0) & (b == 0)) * ((1 << len(self.levels)) - self.terms)  # places behind the last term
        return a, b, times


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


_PAIR_SQL = "lang string, source string, item string, value long"


def _compare_sources(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Both prices of every pair of sources over one shard of a language's terms."""
    rows = table.filter(table["term"].is_null())
    sources = list(zip(rows["source"].to_pylist(), rows["total"].to_pylist(), strict=True))
    number = {source: i for i, (source, _) in enumerate(sources)}
    counts = table.filter(table["term"].is_valid())
    coded = counts["term"].combine_chunks().dictionary_encode()
    owner = np.fromiter(map(number.__getitem__, counts["source"].to_pylist()), np.int64, len(counts))
    trees = CountTrees(len(sources), len(coded.dictionary), owner, coded.indices.to_numpy().astype(np.int64), counts["n"].to_numpy())
    found = []
    for i, (one, one_total) in enumerate(sources):
        for j, (other, other_total) in enumerate(sources[:i]):
            a, b, times = trees.leaf_pairs(i, j)
            p, q = share(a, one_total), share(b, other_total)
            found.append((key[0].as_py(), one, other, int((times * divergence(p, q)).sum())))
            found.append((key[0].as_py(), other, one, int((times * divergence(q, p)).sum())))
    return pa.Table.from_batches([record_batch(found, _PAIR_SQL)])


def _share(count: str, total: str) -> Column:
    return F.expr(f"1 + (1000000000 * (cast({count} as decimal(20,0)) + 1)) div {total}")


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(docs: DataFrame, shard_counts: int = SHARD_COUNTS) -> DataFrame:
    """How far each source of ``docs`` departs from the other sources of its language, and by which terms.

    Reads ``text, lang, source``; NULL counts as empty text. Terms are runs of letters that stand in at least
    three documents of the language. With ``p`` the share of a term in a source, in parts of 10^9 and with
    one added to every count, and ``q`` the share in what it is compared with, the term's price is
    ``floor((p - q)^2 / q)``. Part ``pair`` sums the prices over all terms for every other source of the
    language, zero where it has no terms; part ``term`` lists the 200 terms that are most overused
    against the whole language. Documents without terms still make their source appear.
    """
    spark = docs.sparkSession
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")], F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    path = scratch_path(spark, "term-counts")
    summed = (
        texts.mapInArrow(_count_terms, _COUNT_SQL)
        .repartition("lang", "term")
        .groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    )
    of_term = Window.partitionBy("lang", "term")
    summed.select("lang", "source", "term", "n", F.sum("n").over(of_term).alias("lang_n"), F.sum("documents").over(of_term).alias("documents")).filter(
        F.col("documents") >= LEAST_DOCUMENTS
    ).drop("documents").write.parquet(path)
    kept = spark.read.parquet(path)

    # one row per source: its total, and the total and number of terms of its language
    in_source = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.count("*").alias("counts"))
    terms = kept.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("terms"))
    of_lang = Window.partitionBy("lang")
    sources = (
        texts.select("lang", "source").distinct().join(in_source, ["lang", "source"], "left").join(terms, "lang", "left").na.fill(0)
        .select("lang", "source", (F.col("n") + F.col("terms")).alias("total"), (F.sum("n").over(of_lang) + F.col("terms")).alias("lang_total"),
                F.ceil(F.sum("counts").over(of_lang) / shard_counts).alias("shards"))
    )
    path = scratch_path(spark, "source-totals")
    sources.write.parquet(path)
    sources = spark.read.parquet(path)

    counts = kept.join(sources, ["lang", "source"])
    shard = F.pmod(F.xxhash64("term"), "shards")
    every_shard = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("shards") - 1, F.lit(0))))
    shards = counts.select("lang", shard.alias("shard"), "source", "total", "term", "n").unionByName(
        sources.select("lang", every_shard.alias("shard"), "source", "total", F.lit(None).cast("string").alias("term"), F.lit(None).cast("long").alias("n"))
    )
    pairs = shards.groupBy("lang", "shard").applyInArrow(_compare_sources, _PAIR_SQL)
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    p, q = _share("n", "total"), _share("lang_n", "lang_total")
    overused = counts.select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).filter("p > q")
    priced = overused.select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))
    return _ranked(pairs, "pair").unionByName(_ranked(priced, "term").filter(F.col("rank") <= TOP_TERMS))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the word use of every document source departs from the other sources of its language."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))


# Plain SQL (DuckDB dialect) stating what document_source_divergence returns.
DOCUMENT_SOURCE_DIVERGENCE_SQL = """
WITH d AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents
), w AS (
  SELECT doc, lang, source, translate(unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')),
                                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM d
), kept AS (
  SELECT lang, term, count(*) AS n FROM w GROUP BY lang, term HAVING count(DISTINCT doc) >= 3
), g AS (
  SELECT DISTINCT lang, source FROM d
), c AS (
  SELECT lang, source, term, count(*) AS n FROM w SEMI JOIN kept USING (lang, term) GROUP BY ALL
), full_counts AS (
  SELECT g.lang, g.source, kept.term, coalesce(c.n, 0) AS n, kept.n AS lang_n
  FROM g JOIN kept USING (lang) LEFT JOIN c ON c.lang = g.lang AND c.source = g.source AND c.term = kept.term
), shares AS (
  SELECT lang, source, term, n,
         1 + (1000000000::HUGEINT * (n + 1)) // (sum(n) OVER (PARTITION BY lang, source) + count(*) OVER (PARTITION BY lang, source)) AS p,
         1 + (1000000000::HUGEINT * (lang_n + 1)) // (sum(lang_n) OVER (PARTITION BY lang, source) + count(*) OVER (PARTITION BY lang, source)) AS q
  FROM full_counts
), pairs AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), r AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN pairs ON pairs.lang = a.lang AND pairs.source = a.source AND pairs.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM r)
WHERE part = 'pair' OR rank <= 200
"""
