"""Pack tokenized documents into training sequences of equal length.

Every document becomes its token ids and a closing separator. Full windows are cut off
straight away; the rests are gathered in groups and spread over windows by multiway
Karmarkar-Karp differencing: the two partial partitions with the largest imbalance are
merged with opposing slots until one near-equal partition is left. The window count
rises by one whenever the tokens exceed the capacity; what still stands above a window's
capacity is cut off and fills the room left in others, so a group pads less than one window.

All work is per input split, without a shuffle, over one document and one group at a time.
"""

from __future__ import annotations

import base64
import heapq
import itertools
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CAPACITY = 1024
GROUP = 512  # document rests that are packed together
REMEMBERED_WORDS, REMEMBERED_LENGTH, REMEMBERED_IDS = 400_000, 40, 8  # about 180 MB at most
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space between white space and more white space (or the end) belongs to a longer piece.
_INNER_SPACE = re.compile(r"\s (?:\s|$)")
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordIds(dict):
    """Token ids of words behind a space. Only short words are remembered, so that texts without spaces cannot fill the memory."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> list[int]:
        ids = self.encode(" " + word)
        if len(word) <= REMEMBERED_LENGTH and len(ids) <= REMEMBERED_IDS:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


def word_encoder(rank_file: str) -> Callable[[str], np.ndarray]:
    """An encoder that splits at single spaces, which this split pattern never crosses, and remembers words."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    known = WordIds(plain)

    def encode(text: str) -> np.ndarray:
        if _INNER_SPACE.search(text):
            return np.array(plain(text), np.uint32)
        first, *words = text.split(" ")
        return np.fromiter(itertools.chain(plain(first), itertools.chain.from_iterable(map(known.__getitem__, words))), np.uint32)

    return encode


def text_encoder(rank_file: str) -> Callable[[str], np.ndarray]:
    """A word encoder that gives the vocabulary's added tokens, such as ``<|endoftext|>``, their own ids.

    They are read from the ``.json`` file of the same name beside the rank file. The text between them
    is encoded piece by piece.
    """
    with open(os.path.splitext(rank_file)[0] + ".json", encoding="utf-8") as vocabulary:
        added = {t["content"]: np.array([t["id"]], np.uint32) for t in json.load(vocabulary)["added_tokens"]}
    encode = word_encoder(rank_file)
    if not added:
        return encode
    longest_first = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")

    def encode_all(text: str) -> np.ndarray:
        parts = longest_first.split(text)
        if len(parts) == 1:
            return encode(text)
        return np.concatenate([added[part] if i % 2 else encode(part) for i, part in enumerate(parts)])

    return encode_all


def difference_partition(sizes: list[int], windows: int) -> list[list[int]]:
    """Spread items over ``windows`` subsets of near-equal sums; returns item numbers per subset."""
    if not sizes:
        return []
    none, joined = -1, [np.empty((2, 0), np.int64)]
    nodes, order, heap = len(sizes), itertools.count(), []
    for i, size in enumerate(sizes):
        sums, slots = np.zeros(windows, np.int64), np.full(windows, none)
        sums[0], slots[0] = size, i
        heap.append((-size, next(order), sums, slots))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, a, a_slots = heapq.heappop(heap)
        _, _, b, b_slots = heapq.heappop(heap)
        sums, b_slots = a + b[::-1], b_slots[::-1]
        slots, both = np.maximum(a_slots, b_slots), (a_slots != none) & (b_slots != none)
        if both.any():
            joined.append(np.stack([a_slots[both], b_slots[both]]))
            slots[both] = np.arange(nodes, nodes + joined[-1].shape[1])
            nodes += joined[-1].shape[1]
        rank = np.argsort(-sums, kind="stable")
        sums = sums[rank] - sums.min()
        heapq.heappush(heap, (-int(sums[0]), next(order), sums, slots[rank]))
    pairs, subsets = np.concatenate(joined, 1).T.tolist(), []
    for slot in heap[0][3].tolist():
        subset, todo = [], [slot]
        while todo:
            node = todo.pop()
            if node >= len(sizes):
                todo += pairs[node - len(sizes)]
            elif node != none:
                subset.append(node)
        subsets.append(sorted(subset))
    return subsets


def pack_group(pieces: list[tuple[int, int, np.ndarray, int]], capacity: int = CAPACITY) -> list[list[tuple]]:
    """Pack pieces ``(doc_id, start, ids, doc_tokens)`` into windows of at most ``capacity`` ids."""
    total = sum(len(p[2]) for p in pieces)
    windows = total // capacity
    if total > windows * capacity:
        windows += 1
    packed, above = [], []
    for subset in difference_partition([len(p[2]) for p in pieces], windows):
        window, room = [], capacity
        for doc, start, ids, tokens in (pieces[i] for i in subset):
            if room:
                window.append((doc, start, ids[:room], tokens))
            if len(ids) > room:
                above.append((doc, start + room, ids[room:], tokens))
            room -= min(room, len(ids))
        packed.append((window, room))
    for window, room in packed:
        while room and above:
            doc, start, ids, tokens = above.pop()
            window.append((doc, start, ids[:room], tokens))
            if len(ids) > room:
                above.append((doc, start + room, ids[room:], tokens))
            room -= min(room, len(ids))
    return [window for window, _ in packed if window]


def pack_documents(docs: DataFrame, rank_file: str, separator: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Pack every document of ``doc_id, text``; one row per piece.

    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit numbers; ``start`` counts the
    document's ids before it, ``offset`` the sequence's. A NULL or empty text is a lone separator.
    Repeated rows are packed each on their own; a NULL id stays NULL. Sequence ids are unique, not dense.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, rests = text_encoder(rank_file), []
        sequences = itertools.count(TaskContext.get().partitionId() << 33)
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encode(text.as_py() or ""), np.uint32(separator)).astype("<u4")
                full = len(ids) // capacity * capacity
                rows += [(doc, s, capacity, ids[s : s + capacity].tobytes(), len(ids), next(sequences), 0) for s in range(0, full, capacity)]
                if full < len(ids):
                    rests.append((doc, full, ids[full:].copy(), len(ids)))
                if len(rests) == GROUP:
                    rows += _placed(pack_group(rests, capacity), sequences)
                    rests = []
                if len(rows) > 8192:
                    yield _batch(rows)
                    rows = []
            yield _batch(rows)
        yield _batch(_placed(pack_group(rests, capacity), sequences))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, SCHEMA)


def _placed(windows: list[list[tuple]], sequences: Iterator[int]) -> list[tuple]:
    rows = []
    for window in windows:
        sequence, offset = next(sequences), 0
        for doc, start, ids, tokens in window:
            rows.append((doc, start, len(ids), ids.tobytes(), tokens, sequence, offset))
            offset += len(ids)
    return rows


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in the packed sequences, with a checksum of its token ids."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), default_ranks())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def default_ranks() -> str:
    """The rank file of the byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
