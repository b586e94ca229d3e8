"""Find benchmark items inside documents, allowing a few edits.

An item may occur with up to one edit in twenty characters. By the pigeonhole principle an
occurrence with ``k`` edits holds at least one of ``k + 1`` pieces of the item unchanged. Items of
under twenty characters must occur unchanged and as whole words; they are a single piece with a
space on either side.

The documents are read once, whatever the size of the benchmark. Tasks get a filter with a bit for
each piece and note where a document seems to hold one. A join with the pieces tells which items those
places stand for, and Myers' bit-parallel edit distance verifies their surroundings. Neither the
items nor the documents ever stand in one place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorvault.llm.record_batches import record_batch
from vendorvault.session import scratch_path

CHARACTERS_PER_EDIT = 20
LONGEST_PIECE = CHARACTERS_PER_EDIT + 1  # a short item of 19 characters and its two spaces
BLOCK = 1 << 16  # characters that are hashed at once
FILTER_BITS = 128  # for each piece
LARGEST_FILTER = 1 << 23  # 64-bit words: 64 MB; a fuller filter lets more places pass, which the join drops
_BETWEEN_WORDS = re.compile(r"[\W_]+")
_SHIFTS = (17, 34)  # further parts of a piece's hash, each with its own bit
_PIECE_SQL = "piece long, marks array<long>, size int, item_id long, item string, place int"


def plain_text(text: str | None) -> str:
    """Lower case, with everything but letters and digits reduced to single spaces."""
    return _BETWEEN_WORDS.sub(" ", (text or "").lower()).strip()


def item_pieces(item: str) -> list[tuple[int, str]]:
    """An item cut into one piece more than its error budget, with the place of each."""
    if len(item) < CHARACTERS_PER_EDIT:
        return [(-1, f" {item} ")]
    n = len(item) // CHARACTERS_PER_EDIT + 1
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def myers_best(pattern: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of ``pattern`` to any substring of ``text``, and where the first such substring ends."""
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    plus, minus, score = full, 0, len(pattern)
    best = (score, 0)
    for end, c in enumerate(text, 1):
        match = masks.get(c, 0)
        vertical = match | minus
        horizontal = (((match & plus) + plus) ^ plus) | match
        up, down = (minus | ~(horizontal | plus)) & full, plus & horizontal
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = (down | ~(vertical | up)) & full, up & vertical
        if score < best[0]:
            best = (score, end)
    return best


def closest_occurrence(item: str, text: str, starts: list[int]) -> tuple[int, int, int] | None:
    """``distance, first_char, last_char`` of the best occurrence near the places where the item could start, if within its budget."""
    budget = len(item) // CHARACTERS_PER_EDIT
    if not budget:
        exact = [s for s in starts if text.startswith(item, s)]
        return (0, min(exact), min(exact) + len(item) - 1) if exact else None
    windows: list[list[int]] = []
    for start in sorted(starts):
        a, b = max(0, start - budget), min(len(text), start + len(item) + budget)
        if windows and a <= windows[-1][1]:
            windows[-1][1] = b
        else:
            windows.append([a, b])
    distance, first, last = min((d, a, a + end) for a, b in windows for d, end in [myers_best(item, text[a:b])])
    if distance > budget:
        return None
    _, length = myers_best(item[::-1], text[first:last][::-1])
    return distance, last - length, last - 1


def window_hashes(text: str) -> dict[int, np.ndarray]:
    """Hashes of all windows of 2, 4, 8 and 16 characters, by width."""
    hashes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    factor, width, found = 0x9E3779B97F4A7C15, 1, {}
    while 2 * width <= min(LONGEST_PIECE, len(text)):
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        hashes ^= hashes >> np.uint64(31)
        factor, width = factor * 0xBF58476D1CE4E5B9 % 2**64, 2 * width
        found[width] = hashes
    return found


def _start_width(size: int) -> int:
    """The widest window that fits into a piece; its first and last such window cover the piece."""
    return 1 << size.bit_length() - 1


def _piece_hash(first: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    mixed = (first ^ np.uint64(size)) * np.uint64(0x94D049BB133111EB) + last
    return mixed ^ mixed >> np.uint64(29)


def _pieces_of_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for item_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            item = plain_text(text)
            for place, piece in item_pieces(item) if item else []:
                hashes = window_hashes(piece)[_start_width(len(piece))]
                whole = _piece_hash(hashes[:1], hashes[-1:], len(piece))
                marks = np.concatenate([hashes[:1], whole, *(whole >> np.uint64(shift) for shift in _SHIFTS)]).view(np.int64)
                rows.append((int(marks[1]), marks, len(piece), item_id, item, place))
        columns = list(zip(*rows, strict=True)) or [()] * 6
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.int64(), pa.string(), pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["piece", "marks", "size", "item_id", "item", "place"])


def _filter_of(pieces: DataFrame) -> np.ndarray:
    """Bits for each piece and the start of it, in a filter that grows with their number up to ``LARGEST_FILTER``."""
    size = min(LARGEST_FILTER, 1 << (pieces.count() * FILTER_BITS // 64).bit_length())
    hashes = pieces.select(F.explode("marks").alias("hash"))
    word = F.shiftrightunsigned("hash", 6).bitwiseAND(F.lit(size - 1)).cast("int")
    bit = F.expr("shiftleft(1L, cast(hash & 63 as int))")
    words = np.zeros(size, np.int64)
    for row in hashes.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toLocalIterator():
        words[row["word"]] = row["bits"]
    return words.view(np.uint64)


def _passes(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes whose bit is set."""
    word = words[((hashes >> np.uint64(6)) & np.uint64(len(words) - 1)).view(np.int64)]
    return np.flatnonzero(word >> (hashes & np.uint64(63)) & np.uint64(1))


def _piece_passes(words: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """Places of the pieces all of whose bits are set."""
    places = _passes(words, pieces)
    for shift in _SHIFTS:
        places = places[_passes(words, pieces[places] >> np.uint64(shift))]
    return places


def piece_places(texts: list[str], words: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces that the texts seem to hold, in the order of the texts: number of the text, hash of the piece, and where it starts.

    Pieces have one of the ``sizes``. The texts are searched as one, with a line break between them, which no piece holds.
    """
    joined, pieces, places = "\n".join(f" {text} " for text in texts), [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for block in range(0, len(joined), BLOCK):
        for width, here in window_hashes(joined[block : block + BLOCK + LONGEST_PIECE - 1]).items():
            fitting = [size for size in sizes if _start_width(size) == width]
            starts = _passes(words, here[:BLOCK]) if fitting else ()
            for size in fitting:
                inside = starts[starts + (size - width) < len(here)]
                whole = _piece_hash(here[inside], here[inside + (size - width)], size)
                hit = _piece_passes(words, whole)
                pieces.append(whole[hit])
                places.append(inside[hit] + block)
    found, at = np.concatenate(pieces).view(np.int64), np.concatenate(places)
    order = np.argsort(at, kind="stable")
    first = np.cumsum([0] + [len(text) + 3 for text in texts])
    number = np.searchsorted(first, at[order], "right") - 1
    return number, found[order], at[order] - first[number] - 1


def _candidates(words: np.ndarray, sizes: list[int]):
    """Documents that seem to hold a piece, each row under a number of its own."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = [plain_text(text.as_py()) for text in batch.column(1)]
            number, pieces, places = piece_places(texts, words, sizes)
            held, first = np.unique(number, return_index=True)
            ends = pa.array(np.append(first, len(number)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(values)) for values in (pieces, places)]
            columns = [pa.array(np.arange(row, row + len(held))), batch.column(0).take(pa.array(held)), pa.array([texts[i] for i in held], pa.string()), *lists]
            row += len(held)
            yield pa.RecordBatch.from_arrays(columns, ["row", "key", "text", "pieces", "places"])

    return search


def _verified(names: list[str]):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, found = [], []
            for number, (text, items) in enumerate(zip(batch.column(1), batch.column(2), strict=True)):
                plain = text.as_py()
                for item in items.as_py():
                    hit = closest_occurrence(item["item"], plain, item["starts"])
                    if hit:
                        at.append(number)
                        found.append((item["item_id"], *hit))
            hits = record_batch(found, "item_id long, distance int, first_char long, last_char long")
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64())), *hits.columns], names)

    return verify


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item in it, with the closest occurrence.

    Documents without any item have no row; NULL and empty texts hold none. Case, punctuation and
    white space are ignored. Items of under 20 characters are found only unchanged and as whole words; one
    that is a common word is found in every text with that word. Items without letters and digits are
    not searched; those without an id are found under a NULL one. Repeated documents repeat. Texts of any
    length are searched whole, a block at a time.
    """
    return item_occurrences(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), benchmark)


def item_occurrences(rows: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The same for rows of any key, a number or a string, and a text; the key takes the place of ``doc_id``."""
    spark, key = rows.sparkSession, rows.schema[0]
    kind = key.dataType.simpleString()
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter(F.col("text").isNotNull()).distinct()
    path = scratch_path(spark, "benchmark-pieces")
    items.mapInArrow(_pieces_of_items, _PIECE_SQL).write.parquet(path)
    pieces = spark.read.schema(_PIECE_SQL).parquet(path)
    sizes = sorted(r["size"] for r in pieces.select("size").distinct().collect())

    path = scratch_path(spark, "leak-candidates")
    schema = f"row long, key {kind}, text string, pieces array<long>, places array<long>"
    rows.mapInArrow(_candidates(_filter_of(pieces), sizes), schema).write.parquet(path)
    candidates = spark.read.schema(schema).parquet(path)

    places = candidates.select("row", F.explode(F.arrays_zip("pieces", "places")).alias("hit")).select("row", F.col("hit.pieces").alias("piece"), F.col("hit.places").alias("at"))
    starts = places.join(pieces.drop("marks", "size"), "piece").groupBy("row", "item_id", "item").agg(F.collect_set(F.col("at") - F.col("place")).alias("starts"))
    suspects = starts.groupBy("row").agg(F.collect_list(F.struct("item_id", "item", "starts")).alias("items"))
    names = [key.name, "item_id", "distance", "first_char", "last_char"]
    result = f"`{key.name}` {kind}, item_id long, distance int, first_char long, last_char long"
    return candidates.select("row", "key", "text").join(suspects, "row").select("key", "text", "items").mapInArrow(_verified(names), result)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return contaminated_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
