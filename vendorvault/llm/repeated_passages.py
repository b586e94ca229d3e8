"""Remove every passage of 200 bytes or more that occurs anywhere else, down to the byte.

Suffixes are sampled so that equal passages are sampled alike: each 200-byte window chooses the
32 bytes in it with the smallest hash, and the suffixes that start at chosen places enter the index.
The index is a logarithmic family of levels, each with the hashes of the suffixes' first 32 bytes and
their counts, but no positions. A new batch gets its own level, is joined with every other one for
suffixes that begin alike, and levels of equal size are merged into one of double size.

Windows that chose one place form a run. Where all runs with a repeated start are equal, they are
repeated throughout; where they differ, their bytes are gathered and each window is looked up. A start
with few different runs is settled within a task. For one with many, such as the first words of a common
notice, each window is a row of its own, counted by its hash, so no task holds all runs of a start.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorvault.session import scratch_path

PASSAGE, SEED = 200, 32
BATCHES = 4
FILTER_WORDS = 1 << 20  # 64-bit words of the filter that tasks get: 8 MB
FILTER_STARTS = FILTER_WORDS * 8  # differing starts that set at most one bit in eight; more are joined with the documents
LARGEST_GROUP = 10_000  # different runs with one start that a single task compares
_PLACE_BITS = np.uint64(32)  # a text has less than 2^31 bytes
_MIX = np.uint64(0x9E3779B97F4A7C15)


def sampled_runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last window of every run, the place its windows chose, and the hash of the 32 bytes there."""
    windows = len(text) - PASSAGE + 1
    if windows < 1:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    hashes, factor, width = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), 0x100000001B3, 1
    while width < SEED:
        hashes = hashes[:-width] + hashes[width:] * np.uint64(factor)
        factor, width = factor * factor % 2**64, 2 * width
    hashes ^= hashes >> np.uint64(32)
    hashes *= _MIX
    hashes ^= hashes >> np.uint64(29)
    # The place in the low bits lets the first of equal hashes win.
    least = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    span, width = PASSAGE - SEED + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:windows], least[span - width : span - width + windows])
    place = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    return first, np.append(first[1:], windows) - 1, place[first], hashes[place[first]]


def _suffix_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each sampled suffix's first bytes, with the batch of its document."""
    for batch in batches:
        found = [(part, sampled_runs(text.as_py())[3].view(np.int64)) for part, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)]
        seeds = np.concatenate([s for _, s in found] or [np.empty(0, np.int64)])
        parts = np.repeat(np.array([p for p, _ in found], np.int32), [len(s) for _, s in found])
        yield pa.RecordBatch.from_arrays([pa.array(parts), pa.array(seeds)], ["batch", "seed"])


class SuffixArrayFamily:
    """Levels of sorted suffix starts with their counts; sizes are powers of two in batches."""

    def __init__(self, spark: SparkSession):
        self.spark, self.levels = spark, []

    def _store(self, array: DataFrame) -> DataFrame:
        path = scratch_path(self.spark, "suffixes")
        array.sortWithinPartitions("seed").write.parquet(path)
        return self.spark.read.schema("seed long, n long").parquet(path)

    def add(self, seeds: DataFrame) -> DataFrame:
        """Index a batch of ``seed`` rows; returns the starts that it repeats, within itself or from earlier batches."""
        array, size = self._store(seeds.groupBy("seed").agg(F.count("*").alias("n"))), 1
        while self.levels and self.levels[-1][0] == size:
            _, other = self.levels.pop()  # the merge counts what both hold, so it needs no scan before
            array, size = self._store(array.unionByName(other).groupBy("seed").agg(F.sum("n").alias("n"))), 2 * size
        repeated = array.filter("n > 1").select("seed")
        for _, level in self.levels:
            repeated = repeated.unionByName(array.join(level.select("seed"), "seed").select("seed"))
        self.levels.append((size, array))
        return repeated


def _filter_of(seeds: DataFrame) -> np.ndarray:
    """A bit per hashed start, gathered as at most ``FILTER_WORDS`` words; a full filter lets more pass but loses none."""
    word = F.shiftrightunsigned("seed", 6).bitwiseAND(F.lit(FILTER_WORDS - 1)).cast("int")
    bit = F.expr("shiftleft(1L, cast(seed & 63 as int))")
    words = np.zeros(FILTER_WORDS, np.int64)
    for row in seeds.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits")).toLocalIterator():
        words[row["word"]] = row["bits"]
    return words.view(np.uint64)


_RUN_SQL = "doc_id long, text_hash long, first long, seed long, run long, size int"
_CONTENT_SQL = "seed long, run long, place int, n long, content binary"


Pick = Callable[[np.ndarray, np.ndarray], np.ndarray]  # which runs to take, by their first windows and start hashes


def _in_filter(words: np.ndarray) -> Pick:
    return lambda first, seed: words[((seed >> np.uint64(6)) & np.uint64(FILTER_WORDS - 1)).astype(np.int64)] >> (seed & np.uint64(63)) & np.uint64(1)


def _picked_runs(text: bytes, pick: Pick) -> Iterator[tuple[int, int, int, int, bytes]]:
    """First window, start hash, digest, place of the start, and bytes of each picked run."""
    first, last, place, seed = sampled_runs(text)
    hit = np.flatnonzero(pick(first, seed))
    for a, b, p, s in zip(first[hit].tolist(), last[hit].tolist(), place[hit].tolist(), seed[hit].view(np.int64).tolist(), strict=True):
        content = text[a : b + PASSAGE]
        yield a, s, xxhash.xxh3_64_intdigest(content, p - a) - 2**63, p - a, content


def _repeated_runs(words: np.ndarray):
    """Where runs stand whose start was found more than once."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text_hash, cell in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                rows += [(doc_id, text_hash, first, seed, run, len(content)) for first, seed, run, _, content in _picked_runs(cell.as_py(), _in_filter(words))]
                if len(rows) > 50_000:
                    yield _batch(rows, _RUN_SQL)
                    rows = []
            yield _batch(rows, _RUN_SQL)

    return runs


def _run_contents(words: np.ndarray | None = None):
    """Bytes of runs that differ though they start alike; copies are counted before the shuffle.

    The runs are those that pass the filter or, without one, those whose first windows stand beside the text.
    """

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], list] = {}
        for batch in batches:
            picks = repeat(_in_filter(words)) if words is not None else (_starting_at(firsts.values.to_numpy()) for firsts in batch.column(1))
            for cell, pick in zip(batch.column(0), picks):
                for _, seed, run, place, content in _picked_runs(cell.as_py(), pick):
                    held.setdefault((seed, run), [place, 0, content])[1] += 1
                if len(held) > 50_000:
                    yield _batch([(*key, *value) for key, value in held.items()], _CONTENT_SQL)
                    held = {}
        yield _batch([(*key, *value) for key, value in held.items()], _CONTENT_SQL)

    return contents


def _starting_at(firsts: np.ndarray) -> Pick:
    return lambda first, seed: np.isin(first, firsts)


def _batch(rows: list[tuple], fields: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
    names, types = zip(*(f.split() for f in fields.split(", ")), strict=True)
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, k in zip(columns, types, strict=True)], names)


def covered_bytes(runs: list[tuple[int, bytes, int]]) -> list[list[tuple[int, int]]]:
    """Byte ranges of each run covered by windows that occur more than once among runs with one start.

    A run is its place, its bytes and how often it occurs. Equal windows have the start at the same
    distance, so they are compared distance by distance.
    """
    starts: list[list[int]] = [[] for _ in runs]
    for before in range(max(place for place, _, _ in runs) + 1):
        here = [(i, content[place - before : place - before + PASSAGE], n) for i, (place, content, n) in enumerate(runs) if 0 <= place - before <= len(content) - PASSAGE]
        seen = Counter(window for _, window, _ in here)
        for i, window, n in here:
            if n > 1 or seen[window] > 1:
                starts[i].append(runs[i][0] - before)
    return [merge_ranges([(s, s + PASSAGE) for s in reversed(found)]) for found in starts]


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join ranges, given in order of their starts, that touch or overlap."""
    merged: list[tuple[int, int]] = []
    for a, b in ranges:
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], b))
        else:
            merged.append((a, b))
    return merged


_RANGE_SQL = "seed long, run long, from long, to long"


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Covered ranges of each distinct run; rows come sorted by the hash of their start."""

    def settle(seed: int | None, group: dict[int, list]) -> list[tuple]:
        if not group:
            return []
        ranges = covered_bytes([(place, content, n) for place, n, content in group.values()])
        return [(seed, run, a, b) for run, found in zip(group, ranges, strict=True) for a, b in found]

    current, group = None, {}
    for batch in batches:
        rows = []
        for seed, run, place, n, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if seed != current:
                rows += settle(current, group)
                current, group = seed, {}
            group.setdefault(run, [place, 0, content])[1] += n
        yield _batch(rows, _RANGE_SQL)
    yield _batch(settle(current, group), _RANGE_SQL)


_WINDOW_SQL = "seed long, run long, at long, window long, n long"


def _run_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the runs, by its hash."""
    for batch in batches:
        rows = []
        for seed, run, n, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            rows += [(seed, run, at, xxhash.xxh3_64_intdigest(content[at : at + PASSAGE]) - 2**63, n) for at in range(len(content) - PASSAGE + 1)]
            if len(rows) > 50_000:
                yield _batch(rows, _WINDOW_SQL)
                rows = []
        yield _batch(rows, _WINDOW_SQL)


def _compare_windows(contents: DataFrame) -> DataFrame:
    """The same ranges as ``_compare_runs`` for starts with any number of runs."""
    windows = contents.select("seed", "run", "n", "content").mapInArrow(_run_windows, _WINDOW_SQL)
    repeated = windows.groupBy("seed", "window").agg(F.sum("n").alias("n")).filter("n > 1").select("seed", "window")
    # All windows of a run hold its start, so they overlap and cover one range.
    covered = windows.join(repeated, ["seed", "window"], "left_semi").groupBy("seed", "run")
    return covered.agg(F.min("at").alias("from"), (F.max("at") + PASSAGE).alias("to"))


def _of_text(ids: str, hashes: str) -> Column:
    """Whether a row belongs to the text in ``doc_id`` and ``text_hash``."""
    return F.col("doc_id").eqNullSafe(F.col(ids)) & (F.col("text_hash") == F.col(hashes))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared folder and read again."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repeated_ranges(docs: DataFrame, batches: int = BATCHES, filter_starts: int = FILTER_STARTS, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """Byte ranges ``doc_id, text_hash, from, to`` of ``doc_id, text_hash, text`` (binary) that occur elsewhere; they can overlap.

    Up to ``filter_starts`` starts with differing runs are found in the texts by a filter, more by a join. Starts
    with over ``largest_group`` of them are compared window by window. Neither changes the result.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "sampled")
    batch = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(batches)).cast("int").alias("batch")
    docs.select(batch, "text").mapInArrow(_suffix_seeds, "batch int, seed long").write.partitionBy("batch").parquet(path)
    sampled, family, repeated = spark.read.schema("seed long, batch int").parquet(path), SuffixArrayFamily(spark), None
    for number in range(batches):
        found = family.add(sampled.filter(F.col("batch") == number).select("seed"))
        repeated = found if repeated is None else repeated.unionByName(found)

    runs = _stored(docs.select("doc_id", "text_hash", "text").mapInArrow(_repeated_runs(_filter_of(repeated)), _RUN_SQL), "runs")
    starts = runs.groupBy("seed").agg(F.count("*").alias("n"), F.min("run").alias("run"), F.max("run").alias("other"), F.max("size").alias("size"))
    alike = starts.filter("run = other and n > 1").select("seed", "run", F.lit(0).cast("long").alias("from"), F.col("size").cast("long").alias("to"))

    differing = _stored(starts.filter("run != other").select("seed"), "differing-starts")
    if differing.count() <= filter_starts:
        contents = docs.select("text").mapInArrow(_run_contents(_filter_of(differing)), _CONTENT_SQL)
    else:
        places = runs.join(differing, "seed", "left_semi").groupBy(F.col("doc_id").alias("run_id"), F.col("text_hash").alias("run_hash"))
        held = docs.join(places.agg(F.collect_set("first").alias("firsts")), _of_text("run_id", "run_hash"))
        contents = held.select("text", "firsts").mapInArrow(_run_contents(), _CONTENT_SQL)
    contents = _stored(contents, "run-contents")
    # Stored, so that its size is known when the joins are planned.
    crowded = _stored(contents.groupBy("seed").count().filter(F.col("count") > largest_group).select("seed"), "crowded-starts")
    few, many = (contents.join(crowded, "seed", kind) for kind in ("left_anti", "left_semi"))
    compared = few.select(contents.columns).repartition("seed").sortWithinPartitions("seed").mapInArrow(_compare_runs, _RANGE_SQL)
    ranges = alike.unionByName(compared).unionByName(_compare_windows(many))
    return runs.join(ranges, ["seed", "run"]).select(
        "doc_id", "text_hash", (F.col("first") + F.col("from")).alias("from"), (F.col("first") + F.col("to")).alias("to")
    )


_RESULT_SQL = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def remove_repeats(docs: DataFrame, batches: int = BATCHES, filter_starts: int = FILTER_STARTS, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """Documents without their repeated passages.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``, the last as UTF-8 bytes that can
    end inside a character. All copies of a passage go, the first too; what is left is not searched again.
    A NULL text counts as empty. Every row is a text of its own, so repeated rows are copies of each
    other; ids may repeat or be NULL.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    spans = repeated_ranges(texts, batches, filter_starts, largest_group).groupBy(F.col("doc_id").alias("span_id"), F.col("text_hash").alias("span_hash"))
    spans = spans.agg(F.array_sort(F.collect_set(F.struct("from", "to"))).alias("ranges"))

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            rows = []
            for doc_id, cell, ranges in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                text, removed = cell.as_py(), merge_ranges([(r["from"], r["to"]) for r in ranges or []])
                ends = [0, *(x for span in removed for x in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True))
                rows.append((doc_id, len(text), len(text) - len(kept), len(removed), hashlib.sha256(kept).hexdigest(), kept))
            yield _batch(rows, _RESULT_SQL)

    return texts.join(spans, _of_text("span_id", "span_hash"), "left").select("doc_id", "text", "ranges").mapInArrow(cut, _RESULT_SQL)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that occur elsewhere are gone."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).drop("kept")
