"""Turn documents into fill-in-the-middle training texts with a piece table.

A document is a row of descriptors over two buffers that never change: its own UTF-8 bytes and the
sentinels. Cutting splits a descriptor, an arrangement permutes them, and the inverse permutation
brings the document back. Bytes are copied only when the finished text is written out; checksums
read the buffers through the descriptors.

Where a document is cut, and how it is arranged, follows from a hash of its id alone, so a repeated
run gives the same training texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorvault.llm.record_batches import record_batch

MARKS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
# Places of prefix, middle, suffix and their marks <P>, <S>, <M> in the finished text.
ARRANGEMENTS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}
SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string, output string"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


class PieceTable:
    """A text as descriptors ``(buffer, start, end)`` over buffers that are never changed."""

    def __init__(self, pieces: Sequence[tuple[bytes, int, int]]):
        self.pieces = list(pieces)

    def cut(self, at: int) -> None:
        """Split the descriptor that holds byte ``at``; at an edge an empty one arises."""
        for i, (buffer, start, end) in enumerate(self.pieces):
            if at <= end - start:
                self.pieces[i : i + 1] = [(buffer, start, start + at), (buffer, start + at, end)]
                return
            at -= end - start
        raise IndexError("cut behind the end of the text")

    def arranged(self, order: Sequence[int]) -> PieceTable:
        """The descriptors in another order."""
        return PieceTable([self.pieces[i] for i in order])

    def restored(self, order: Sequence[int]) -> PieceTable:
        """The descriptors as they stood before ``arranged(order)``."""
        return self.arranged(np.argsort(order).tolist())

    def views(self) -> Iterator[memoryview]:
        return (memoryview(buffer)[start:end] for buffer, start, end in self.pieces)

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for view in self.views():
            digest.update(view)
        return digest.hexdigest()

    def __bytes__(self) -> bytes:
        return b"".join(self.views())


def unit_starts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the units of a text begin, and where its characters do.

    A unit is a run of ASCII letters or any other single character.
    """
    raw = np.frombuffer(text, np.uint8)
    character, letter = (raw & 0xC0) != 0x80, _LETTER[raw]
    begins = character.copy()
    begins[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(begins), character


def restore(output: bytes, form: str) -> PieceTable:
    """The document behind a finished text, which holds each mark once."""
    table = PieceTable([(output, 0, len(output))])
    if form == "plain":
        return table
    order, marks = ARRANGEMENTS[form], list(MARKS.values())
    starts = [(output.index(marks[place - 3]), len(marks[place - 3])) for place in order[::2]]
    for edge in [edge for at, size in starts for edge in (at, at + size)][1:]:
        table.cut(edge)
    return PieceTable(table.restored(order).pieces[:3])


def fill_in_middle_form(doc_id: int | None, text: bytes, seed: int = 1) -> tuple:
    """One row of ``SCHEMA`` for a document."""
    draw = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, plain, suffix_first = (int(draw[i : i + 8], 16) for i in range(0, 32, 8))
    starts, character = unit_starts(text)
    n, table = len(starts), PieceTable([(text, 0, len(text))])
    if not text or any(mark in text for mark in MARKS.values()) or plain % 100 >= 100 - PLAIN_PERCENT:
        form, prefix_chars, middle_chars = "plain", None, None
    else:
        form = "spm" if suffix_first % 100 < SUFFIX_FIRST_PERCENT else "psm"
        first, last = (int(starts[k]) if k < n else len(text) for k in sorted((one % (n + 1), other % (n + 1))))
        table.cut(last)
        table.cut(first)
        prefix_chars, middle_chars = int(character[:first].sum()), int(character[first:last].sum())
        table.pieces += [(mark, 0, len(mark)) for mark in MARKS.values()]
        table = table.arranged(ARRANGEMENTS[form])
    output = bytes(table)
    return doc_id, n, form, prefix_chars, middle_chars, table.sha256(), restore(output, form).sha256(), output.decode()


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Every document of ``doc_id, text`` as a training text, with what is needed to check it.

    ``n`` counts its units, ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` or ``plain``, and ``output``
    is the finished text. ``restored_sha256`` is the checksum of the document rebuilt from ``output``
    and ``form``. NULL and empty texts, and texts that already hold a mark, stay plain. A NULL id is
    hashed as an empty one; repeated rows repeat. A text is held in memory whole, a few times over.
    """

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
            yield record_batch([fill_in_middle_form(doc_id, text.as_py(), seed) for doc_id, text in rows], SCHEMA)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(transform, SCHEMA)


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was cut and arranged, with checksums of the result and of the document rebuilt from it."""
    return fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet")).drop("output")


# Plain SQL (DuckDB dialect) stating what document_middles returns.
DOCUMENT_MIDDLES_SQL = """
WITH u AS (
  SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[A-Za-z]+|[^A-Za-z]') AS units,
         sha256('1:' || doc_id::VARCHAR) AS draw
  FROM documents
), h AS (
  SELECT *, len(units) AS n, ('0x' || draw[1:8])::BIGINT AS h1, ('0x' || draw[9:16])::BIGINT AS h2,
         ('0x' || draw[17:24])::BIGINT AS h3, ('0x' || draw[25:32])::BIGINT AS h4
  FROM u
), c AS (
  SELECT *, least(h1 % (n + 1), h2 % (n + 1)) AS a, greatest(h1 % (n + 1), h2 % (n + 1)) AS b,
         CASE WHEN text = '' OR contains(text, '<P>') OR contains(text, '<S>') OR contains(text, '<M>') OR h3 % 100 >= 90 THEN 'plain'
              WHEN h4 % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
  FROM h
), p AS (
  SELECT *, array_to_string(units[1:a], '') AS prefix, array_to_string(units[a + 1:b], '') AS middle, array_to_string(units[b + 1:], '') AS suffix
  FROM c
)
SELECT doc_id, n::BIGINT AS n, form,
       CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM p
"""
