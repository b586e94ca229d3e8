"""Score documents with a language model: a weighted automaton over smoothed n-grams.

A state stands for the words just read, as many as the model knows in a row. An arc leads on if the
training texts hold its n-gram; otherwise the failure arc falls back to a shorter context at a
price, down to single words, where every word has an arc. One walk from left to right carries the
state and adds up the log-probabilities. Arcs are weighted by counts with Dirichlet smoothing:
``p(w | context) = (c(context w) + strength * p(w | shorter context)) / (c(context) + strength)``.

The model is as large as the corpus and never in one place. Documents are dealt over blocks of
bounded size. A block sends the keys of its n-grams to the parts of the model, which add up the
counts of all blocks and send back the totals, so each block gets the piece of the automaton that its own
documents can reach. N-grams are told apart by 63-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorvault.llm.record_batches import record_batch

ORDER, STRENGTH = 2, 100.0
BLOCK_BYTES = 8_000_000  # of text
REMEMBERED_WORDS, REMEMBERED_LENGTH = 300_000, 40
HELD_TOKENS = 2_000_000
END = b" "  # no word, so it can stand for the end of a text
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hashes of words; short ones are remembered, so memory stays bounded whatever the texts hold."""

    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh64_intdigest(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = found
        return found

    def of_text(self, text: bytes) -> np.ndarray:
        """Hashes of a text's words and of the end behind them."""
        words = text.lower().split()
        words.append(END)
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))



def ngram_keys(words: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """Keys of the n-grams that end at each word, one row for each n; zero where the text is too short for it.

    ``words`` are the hashes of texts laid end to end, ``lengths`` theirs. The first word follows an end.
    """
    keys = np.zeros((order, len(words)), np.uint64)
    keys[0] = words | np.uint64(1)
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    for n in range(1, order):
        before = np.roll(keys[n - 1], 1)  # the last text closes with an end, which the first one follows
        longer = ((before ^ (before >> np.uint64(29))) * _MIX + words) << np.uint64(1)
        keys[n] = np.where(place >= n - 1, longer, 0)
    return keys


def packed(numbers: np.ndarray) -> bytes:
    """Eight-byte numbers as planes of bytes, in which sorted or small numbers compress well."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def walk(arcs: list[list[float]], failures: list[list[float]]) -> float:
    """Log-probability of a text: one walk through the automaton.

    ``arcs[n][i]`` weighs the arc for word ``i`` from the state of ``n`` words, positive if there is none;
    ``failures[n][i]`` weighs leaving that state for the one with a word less.
    """
    longest = len(arcs) - 1
    state, total = min(1, longest), 0.0  # the end of the text before
    for i in range(len(arcs[0])):
        weight = arcs[state][i]
        while weight > 0:
            total += failures[state][i]
            state -= 1
            weight = arcs[state][i]
        total += weight
        if state < longest:
            state += 1
    return total


def automaton_weights(counts: np.ndarray, tokens: int, vocabulary: int, strength: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the arcs and failure arcs met by each word, from the training counts of its n-grams."""
    share = (counts[0] + 0.5) / (tokens + 0.5 * (vocabulary + 1))
    arcs, failures = np.log10(share)[None], np.zeros((1, len(share)))
    for n in range(1, len(counts)):
        context = np.roll(counts[n - 1], 1)
        share = (counts[n] + strength * share) / (context + strength)
        arcs = np.vstack([arcs, np.where(counts[n] > 0, np.log10(share), 1.0)])
        failures = np.vstack([failures, np.log10(strength / (context + strength))])
    return arcs, failures


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents that the model never learns from; a NULL id counts as the text ``""``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 1


def training_size(texts: DataFrame) -> tuple[int, int]:
    """Number of tokens and of distinct tokens in the training texts, the ends included."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, tokens = WordHashes(), [], 0
        for batch in batches:
            for text in batch.column(0):
                held.append(hashes.of_text(text.as_py()))
                tokens += len(held[-1])
                if tokens > HELD_TOKENS:
                    yield distinct(held, tokens)
                    held, tokens = [], 0
        if held:
            yield distinct(held, tokens)

    def distinct(held: list[np.ndarray], tokens: int) -> pa.RecordBatch:
        """Each word once; the first one carries the number of tokens."""
        found = np.unique(np.concatenate(held)).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.append(tokens, np.zeros(len(found) - 1, np.int64)))], ["word", "tokens"])

    found = texts.mapInArrow(words, "word long, tokens long").groupBy("word").agg(F.sum("tokens").alias("tokens"))
    row = found.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    return row["tokens"], row["words"]


_KEYS_SQL = "part long, block long, keys binary, counts binary"
_TOTALS_SQL = "part long, block long, totals binary"
SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _block_keys(table: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, whether each word is learnt from, the distinct n-gram keys of a block, and where each word's are among them."""
    hashes = WordHashes()
    texts = [hashes.of_text(text.as_py()) for text in table["text"]]
    lengths = np.array([len(t) for t in texts])
    learn = np.repeat(~np.array(table["held_out"].to_pylist(), bool), lengths)
    keys, where = np.unique(ngram_keys(np.concatenate(texts), lengths, order), return_inverse=True)
    return lengths, learn, keys, where.reshape(order, -1)


def score_texts(docs: DataFrame, order: int = ORDER, strength: float = STRENGTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every document of ``doc_id, text`` under a model of the texts outside the held-out fifth.

    Texts are split at white space, capitals become small, and each text closes with an end, which counts
    as a token. ``score`` is the model's log10 probability of the text, ``base_score`` that of its single
    words; ``n_known`` counts tokens that occur in training texts. NULL counts as empty text, of which the
    end alone is scored. Repeated rows repeat and are learnt from as often. A text is held in memory whole.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    tokens, vocabulary = training_size(texts.filter("not held_out").select("text"))
    blocks = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).repartition(blocks, "block")

    def ask(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """A block's n-gram keys in order, cut by the part of the model that counts them, with the block's own counts."""
        _, learn, keys, where = _block_keys(table, order)
        counts = sum(np.bincount(w[learn], minlength=len(keys)) for w in where).astype(np.int64)
        part = (keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        slices = [slice(a, b) for a, b in zip(first, [*first[1:], len(keys)], strict=True)]
        return pa.Table.from_batches([record_batch([(int(part[s.start]), key[0].as_py(), packed(keys[s]), packed(counts[s])) for s in slices], _KEYS_SQL)])

    def count(table: pa.Table) -> pa.Table:
        """The counts of all blocks for each key, returned to every block in the order of its keys."""
        keys = [unpacked(k.as_py()) for k in table["keys"]]
        counts = np.concatenate([unpacked(c.as_py()) for c in table["counts"]])
        _, where = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(where, counts).astype(np.int64)[where]
        answers = np.split(totals, np.cumsum([len(k) for k in keys])[:-1])
        rows = zip(table["part"].to_pylist(), table["block"].to_pylist(), map(packed, answers), strict=True)
        return pa.Table.from_batches([record_batch(list(rows), _TOTALS_SQL)])

    def score(table: pa.Table, totals: pa.Table) -> pa.Table:
        lengths, _, keys, where = _block_keys(table, order)
        total = np.concatenate([unpacked(t.as_py()) for t in totals.sort_by("part")["totals"]]).astype(np.int64)
        total[keys == 0] = 0
        counts = total[where]
        arcs, failures = automaton_weights(counts, tokens, vocabulary, strength)
        rows, end = [], 0
        for doc_id, held, n in zip(table["doc_id"].to_pylist(), table["held_out"].to_pylist(), lengths.tolist(), strict=True):
            here, end = slice(end, end + n), end + n
            found = walk(arcs[:, here].tolist(), failures[:, here].tolist())
            rows.append((doc_id, held, n, int((counts[0, here] > 0).sum()), tokens, float(arcs[0, here].sum()), found))
        return pa.Table.from_batches([record_batch(rows, SCHEMA)])

    asked = dealt.groupBy("block").applyInArrow(ask, _KEYS_SQL)
    counted = asked.repartition(blocks, "part").groupBy("part").applyInArrow(count, _TOTALS_SQL)
    return dealt.groupBy("block").cogroup(counted.repartition(blocks, "block").groupBy("block")).applyInArrow(score, SCHEMA)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a language model of the others."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"))
