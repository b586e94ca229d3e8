"""Locate damaged records of a web archive by comparing hash trees of two replicas.

Records are hashed where they lie. The digests of each position (offset or record number) are
combined, and ordered ranges of ``FANOUT`` neighbours are hashed into the level above, up to one
root. The audit compares the roots and goes down only into ranges whose digests differ, so equal
replicas cost one comparison after hashing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorvault.session import checkpoint_dir

FANOUT = 64


def record_digests(records: DataFrame, position: str, content: list[str]) -> DataFrame:
    """Digest of each position: ``node, digest, records``.

    Positions can repeat: their records' hashes are added up word by word, so any number combines in
    any order before the shuffle. Records without a position stand at -1. NULL and empty content differ.
    """
    parts = [F.coalesce(F.concat(F.lit("="), F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in content]
    hashed = records.select(F.coalesce(F.col(position).cast("long"), F.lit(-1)).alias("node"), F.sha2(F.concat(*parts), 256).alias("sha"))
    words = [F.sum(F.conv(F.substring("sha", 1 + 8 * i, 8), 16, 10).cast("long")).alias(f"w{i}") for i in range(8)]
    return hashed.groupBy("node").agg(F.count("*").alias("records"), *words).select(
        "node", F.sha2(F.concat_ws(",", "records", *[f"w{i}" for i in range(8)]), 256).alias("digest"), "records"
    )


def level_above(nodes: DataFrame) -> DataFrame:
    """Hash ordered ranges of ``FANOUT`` neighbouring nodes into one node each."""
    children = F.array_sort(F.collect_list(F.struct("node", "digest")))
    return nodes.groupBy(F.floor(F.col("node") / FANOUT).alias("node")).agg(
        F.sha2(F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["node"], c["digest"])), ","), 256).alias("digest"), F.sum("records").alias("records")
    )


def hash_tree(records: DataFrame, position: str, content: list[str], height: int) -> list[DataFrame]:
    """Levels of the tree from the positions up; each is stored in the checkpoint folder."""
    levels = [record_digests(records, position, content).checkpoint()]
    for _ in range(height):
        levels.append(level_above(levels[-1]).checkpoint())
    return levels


def audit_replicas(original: DataFrame, replica: DataFrame, position: str, content: list[str]) -> DataFrame:
    """Positions at which two replicas differ.

    Returns ``position, finding`` (``altered``, ``missing`` or ``added`` in the replica), the number of
    records there and both digests. Two empty or equal replicas give no row.
    """
    checkpoint_dir(original.sparkSession)
    largest = original.select(position).unionByName(replica.select(position)).agg(F.max(F.abs(F.col(position).cast("long")))).first()[0] or 0
    height = 1
    while FANOUT**height <= largest:
        height += 1
    ours, theirs = (hash_tree(side, position, content, height) for side in (original, replica))
    suspects = None
    for level in range(height, -1, -1):
        a, b = ours[level], theirs[level]
        if suspects is not None:
            parent = F.floor(F.col("node") / FANOUT) == F.col("parent")
            a, b = a.join(suspects, parent, "left_semi"), b.join(suspects, parent, "left_semi")
        b = b.select("node", F.col("digest").alias("replica_digest"), F.col("records").alias("replica_records"))
        differing = a.join(b, "node", "full").filter(~F.col("digest").eqNullSafe(F.col("replica_digest")))
        if level:  # stored, as both sides of the next level read it
            suspects = differing.select(F.col("node").alias("parent")).checkpoint()
    finding = F.when(F.col("replica_digest").isNull(), "missing").when(F.col("digest").isNull(), "added").otherwise("altered")
    return differing.select(F.col("node").alias("position"), finding.alias("finding"), "records", "replica_records", "digest", "replica_digest")
