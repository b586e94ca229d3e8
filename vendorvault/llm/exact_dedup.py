"""Exact deduplication with Grace hashing: equal texts are found by comparing complete content.

Each input split first folds its own copies, so a text held by a third of all rows reaches
the shuffle once per split. The folded records are then partitioned by hash; every bucket is
read into an open-addressing table that compares whole texts. There are as many buckets as
the measured bytes need for each to fill half a table, so one pass settles nearly all texts whatever
the size of the input. Texts for which a bucket's table has no room are spilled to files in the
shared checkpoint folder and partitioned anew, by another hash and into more buckets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorvault.session import scratch_path

TABLE_BYTES = 96 * 1024 * 1024
_RECORD = pa.schema([("doc_id", pa.int64()), ("copies", pa.int64()), ("sha256", pa.string()), ("text", pa.binary()), ("settled", pa.bool_())])
_RECORD_SQL = "doc_id long, copies long, sha256 string, text binary, settled boolean"


class ContentTable:
    """Open addressing with linear probing over complete texts, holding at most ``room`` bytes of them."""

    def __init__(self, room: int):
        self.room, self.entries, self.slots = room, [], [-1] * 1024

    def add(self, text: bytes, doc_id: int | None, copies: int) -> bool:
        """Count a text in; false if it is new and there is no room. An empty table takes any one text."""
        slot = self._slot(text)
        if self.slots[slot] >= 0:
            entry = self.entries[self.slots[slot]]
            entry[1] = max((x for x in (entry[1], doc_id) if x is not None), default=None)
            entry[2] += copies
            return True
        if self.entries and len(text) + 100 > self.room:
            return False
        self.room -= len(text) + 100
        self.slots[slot] = len(self.entries)
        self.entries.append([text, doc_id, copies])
        if 2 * len(self.entries) > len(self.slots):
            self.slots = [-1] * (4 * len(self.slots))
            for number, entry in enumerate(self.entries):
                self.slots[self._slot(entry[0])] = number
        return True

    def _slot(self, text: bytes) -> int:
        slot = hash(text) % len(self.slots)
        while self.slots[slot] >= 0 and self.entries[self.slots[slot]][0] != text:
            slot = (slot + 1) % len(self.slots)
        return slot


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Record batches of about 16 MB."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[3] or b"")
        if size > 16_000_000:
            yield pa.RecordBatch.from_pylist([dict(zip(_RECORD.names, r, strict=True)) for r in held], schema=_RECORD)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist([dict(zip(_RECORD.names, r, strict=True)) for r in held], schema=_RECORD)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for doc_id, copies, text in zip(*(batch.column(c) for c in ("doc_id", "copies", "text")), strict=True):
            yield doc_id.as_py(), copies.as_py(), text.as_py()


def _fold_split(table_bytes: int):
    """Fold the copies of one split; a full table is handed on and begun anew."""

    def rows(batches):
        table = ContentTable(table_bytes)
        for doc_id, copies, text in _records(batches):
            if not table.add(text, doc_id, copies):
                yield from ((i, n, None, t, False) for t, i, n in table.entries)
                table = ContentTable(table_bytes)
                table.add(text, doc_id, copies)
        yield from ((i, n, None, t, False) for t, i, n in table.entries)

    return lambda batches: _batches(rows(batches))


def _settle_bucket(table_bytes: int):
    """Settle the texts that fit the table; hand back all records of the others."""

    def rows(batches):
        table = ContentTable(table_bytes)
        for doc_id, copies, text in _records(batches):
            if not table.add(text, doc_id, copies):
                yield doc_id, copies, None, text, False
        yield from ((i, n, hashlib.sha256(t).hexdigest(), None, True) for t, i, n in table.entries)

    return lambda batches: _batches(rows(batches))


def content_groups(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per distinct text: ``text_sha256, keep_id`` (the largest id), ``group_size``."""
    spark = docs.sparkSession
    records = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.lit(1).cast("long").alias("copies"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    ).mapInArrow(_fold_split(table_bytes), _RECORD_SQL)
    settled, level = None, 0
    buckets, rest = int(spark.conf.get("spark.sql.shuffle.partitions", "200")), docs.select("text")
    while True:
        size = rest.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
        buckets = max(buckets, 2 * size // table_bytes) if not level else max(2 * buckets, 4 * size // table_bytes)
        path = scratch_path(spark, f"grace-{level}")
        records.repartition(buckets, F.xxhash64("text", F.lit(level))).mapInArrow(_settle_bucket(table_bytes), _RECORD_SQL).write.parquet(path)
        found = spark.read.schema(_RECORD_SQL).parquet(path)
        done = found.filter("settled").select(F.col("sha256").alias("text_sha256"), F.col("doc_id").alias("keep_id"), F.col("copies").alias("group_size"))
        settled = done if settled is None else settled.unionByName(done)
        records = rest = found.filter("not settled")
        if records.isEmpty():
            return settled
        level += 1


def exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Per document: ``doc_id, keep_id, group_size, kept, text_sha256``; only unchanged texts are equal.

    The row with the largest id of each group is kept. A NULL text counts as empty; rows with a NULL
    id are kept only where no copy has an id. Rows that repeat id and text get the same decision.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256"))
    return rows.join(content_groups(docs, table_bytes), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
