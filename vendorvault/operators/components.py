"""Connected components of an undirected graph by min-label propagation.

Each round gives every node the smallest label among itself and its neighbours,
then jumps pointers (a node takes the label of its label), which roughly halves
path lengths each round. The loop stops when no label changes. Every round's
labels are cut from their lineage with a reliable checkpoint, so a long run
neither re-plans an ever-growing query nor recomputes from the start after a
lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorvault.session import checkpoint_dir


def connected_components(
    edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int | None = None
) -> DataFrame:
    """Label every node that has an edge with the smallest node id of its component.

    ``edges`` holds undirected edges between orderable node ids. Returns
    ``node, label``. Rounds continue until no label changes; a ``max_rounds``
    that is reached first raises instead of returning unfinished labels.
    """
    checkpoint_dir(edges.sparkSession)
    both = (
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
        .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
        .filter(F.col("a") != F.col("b"))
        .distinct()
        .checkpoint(eager=True)
    )
    labels = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("label")).select(
        F.col("a").alias("node"), "label"
    )
    labels = labels.checkpoint(eager=True)
    rounds = 0
    while True:
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"labels still changing after {max_rounds} rounds")
        rounds += 1
        neighbour = both.join(labels.select(F.col("node").alias("b"), F.col("label").alias("nl")), "b").groupBy("a").agg(
            F.min("nl").alias("nl")
        )
        spread = labels.join(neighbour, labels["node"] == neighbour["a"], "left").select(
            "node", F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        jumped = spread.alias("s").join(
            spread.select(F.col("node").alias("_n"), F.col("label").alias("_l")), F.col("s.label") == F.col("_n"), "left"
        ).select("node", F.least("label", F.coalesce("_l", "label")).alias("label"))
        jumped = jumped.checkpoint(eager=True)
        changed = jumped.join(labels.select("node", F.col("label").alias("_old")), "node").filter(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    return labels
