"""Near-duplicate groups by SimHash fingerprints and a Gray-ordered hierarchical index.

Two fingerprints that differ in at most two bits agree on at least two of four 16-bit quarters,
so they share one of six masked patterns of 32 bits. These patterns are the index's top nodes,
dealt over the cluster. Below, fingerprints stand in the order of their Gray rank; every node
keeps the bits that all fingerprints under it share. A search adds up the differing bits from
node to node and leaves out a whole group as soon as they exceed the limit.

A fingerprint has at most 2,080 others within two bits, so links grow with the fingerprints, not
with the square of a group; each task hands on only links that span its groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorvault.operators.components import connected_components
from vendorvault.session import checkpoint_dir

SHINGLE_WORDS, MAX_BITS, SEED = 3, 2, 42
FANOUT, QUERY_BLOCK = 16, 2048


def simhash(text: bytes) -> int:
    """Signed 64-bit fingerprint of a text's word shingles; zero if it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(SHINGLE_WORDS, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - width + 1].tolist()
    stops = ends[width - 1 :].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), 65536):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at : at + 65536], stops[at : at + 65536], strict=True)], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(text: Column) -> Column:
    """SimHash of a text column; a NULL text counts as empty."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: simhash(bytes(x)))

    return of(F.coalesce(text, F.lit("")).cast("binary"))


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each number in the Gray code sequence."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(values: np.ndarray, groups: np.ndarray, max_bits: int = MAX_BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within ``max_bits`` in the same group.

    ``groups`` is sorted, and ``values`` in Gray order within each group. The index over all groups
    is built level by level: a node covers up to ``FANOUT`` neighbours of the level below.
    """
    levels = []  # from the leaves up: mask of shared bits, pattern, first child, number of children, last leaf
    ones, zeros, owner, last = values, values, groups, np.arange(len(values))
    first, count = np.arange(len(values)), np.zeros(len(values), np.int64)
    while True:
        levels.append((~(ones ^ zeros), ones, first, count, last))
        start = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        if len(start) == len(owner):
            break
        within = np.arange(len(owner)) - np.repeat(start, np.diff(np.append(start, len(owner))))
        first = np.flatnonzero(within % FANOUT == 0)
        count = np.diff(np.append(first, len(owner)))
        ones, zeros = np.bitwise_and.reduceat(ones, first), np.bitwise_or.reduceat(zeros, first)
        last, owner = last[first + count - 1], owner[first]
    root = np.searchsorted(owner, groups)
    crowded = np.flatnonzero(levels[-1][4][root] > np.arange(len(values)))
    for at in range(0, len(crowded), QUERY_BLOCK):
        query = crowded[at : at + QUERY_BLOCK]
        node, differing, seen = root[query], np.zeros(len(query), np.int64), levels[-1][0][root[query]]
        for level in range(len(levels) - 1, 0, -1):
            _, _, first, count, _ = levels[level]
            n = count[node]
            child = np.repeat(first[node] - np.cumsum(n) + n, n) + np.arange(n.sum())
            query, differing, seen = np.repeat(query, n), np.repeat(differing, n), np.repeat(seen, n)
            mask, pattern, _, _, last = levels[level - 1]
            differing = differing + np.bitwise_count((values[query] ^ pattern[child]) & mask[child] & ~seen)
            near = (differing <= max_bits) & (last[child] > query)
            query, node, differing, seen = query[near], child[near], differing[near], mask[child[near]]
        yield query, node


def spanning_links(values: np.ndarray, groups: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links from each fingerprint to the first one of its connected group; those alone have none."""
    label = np.arange(len(values))
    for a, b in close_pairs(values, groups, max_bits):
        while True:
            la, lb = label[a], label[b]
            apart = la != lb
            if not apart.any():
                break
            np.minimum.at(label, np.maximum(la, lb)[apart], np.minimum(la, lb)[apart])
            while (label[label] != label).any():
                label = label[label]
    linked = np.flatnonzero(label != np.arange(len(values)))
    return values[linked], values[label[linked]]


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``src, dst`` that connect all distinct fingerprints within ``max_bits`` (2 at most) of each other."""
    if max_bits > 2:
        raise ValueError("the top nodes find pairs that differ in at most two bits")
    masks = [sum(0xFFFF << (16 * q) for q in pair) for pair in combinations(range(4), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    top = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("pattern")) for i, m in enumerate(signed)]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(mask, pattern, fp):
            values = fp.view(np.uint64)
            changes = np.concatenate([[False], (mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])])
            groups = np.cumsum(changes)
            order = np.lexsort((gray_rank(values), groups))
            a, b = spanning_links(values[order], groups[order], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["src", "dst"])

        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns, strict=True)]
            mask, pattern, _ = held
            if not len(mask):
                continue
            whole = int(np.flatnonzero((mask != mask[-1]) | (pattern != pattern[-1]))[-1:].sum() + 1) if (mask[0], pattern[0]) != (mask[-1], pattern[-1]) else 0
            if whole:
                yield links(*(h[:whole] for h in held))
                held = [h[whole:] for h in held]
        if len(held[0]):
            yield links(*held)

    return (
        fingerprints.select("fp", top.alias("top"))
        .select(F.col("top.mask").cast("long").alias("mask"), "top.pattern", "fp")
        .repartition("mask", "pattern")
        .sortWithinPartitions("mask", "pattern")
        .mapInArrow(search, "src long, dst long")
    )


def first_of_group(rows: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``key, fp`` of every row with ``first_key``, the smallest key among all rows reachable by links."""
    distinct = rows.groupBy("fp").agg(F.min("key").alias("first_key"))
    labels = connected_components(fingerprint_links(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    named = distinct.join(labels, "fp", "left").withColumn("label", F.coalesce("label", "fp"))
    components = named.groupBy("label").agg(F.min("first_key").alias("first_key"))
    by_fingerprint = named.select("fp", "label").join(components, "label").select("fp", "first_key")
    return rows.join(by_fingerprint, "fp").select("key", "fp", "first_key")


def near_duplicate_groups(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document: ``doc_id, fingerprint`` (hexadecimal) and ``component_id``, the smallest id reachable by links.

    Texts without words share the fingerprint zero and are linked like others. Rows with a NULL id
    count as members but never name a group, unless it has no other; repeated rows repeat.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("key"), fingerprint(F.col("text")).alias("fp")).checkpoint()
    return first_of_group(rows, max_bits).select(
        F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first_key").alias("component_id")
    )


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its fingerprint and its group of near-duplicates."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
