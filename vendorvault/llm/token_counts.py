"""Count the tokens of a unigram segmentation without building it.

An Aho-Corasick automaton lists the vocabulary pieces that end at each character; dynamic
programming keeps the best score up to there and its number of pieces. As in the tokenizer, the
piece that starts first wins a tie, a character that is no piece itself scores ten less than
the worst piece, and such characters count as their UTF-8 bytes.

No piece crosses a line end or the start of a word, so short words are segmented once and remembered.
"""

from __future__ import annotations

import itertools
import math
import os
import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REMEMBERED_WORDS, REMEMBERED_LENGTH = 300_000, 40  # about 130 MB at most
SPACE = "▁"  # stands for a space in the vocabulary
UNKNOWN_PENALTY = 10
_WORDS = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+")


def read_pieces(model_file: str) -> dict[str, float]:
    """Scores of a vocabulary's ordinary pieces, without control, unknown and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if not any(f(i) for f in special)}


class Segmented(dict):
    """Pieces and score of words. Only short words are remembered, so that texts without spaces cannot fill the memory."""

    def __init__(self, segment: Callable[[str], tuple[int, float]]):
        super().__init__()
        self.segment = segment

    def __missing__(self, word: str) -> tuple[int, float]:
        found = self.segment(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = found
        return found


class PieceCounter:
    """Number of pieces and score of the best segmentation under ``pieces``."""

    def __init__(self, pieces: dict[str, float]):
        self.known = Segmented(self.segment)
        self.characters = {p for p in pieces if len(p) == 1}
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score, 1))
        self.automaton.make_automaton()
        self.by_word = not any("\n" in p or SPACE in p.lstrip(SPACE) for p in pieces)

    def segment(self, word: str) -> tuple[int, float]:
        """Pieces and score of the best segmentation of one word."""
        best, counts = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        matches = self.automaton.iter(word) if self.characters.issuperset(word) else self._with_unknown(word)
        for end, (length, score, count) in matches:  # of those with one end, the longest comes first
            total = best[end + 1 - length] + score
            if total > best[end + 1]:
                best[end + 1], counts[end + 1] = total, counts[end + 1 - length] + count
        return counts[-1], best[-1]

    def _with_unknown(self, word: str) -> Iterator[tuple[int, tuple[int, float, int]]]:
        """All matches by end, and after them each character that is no piece."""
        ends: list[list] = [[] for _ in word]
        for end, match in self.automaton.iter(word):
            ends[end].append((end, match))
        for end, character in enumerate(word):
            if character not in self.characters:
                ends[end].append((end, (1, self.unknown, len(character.encode()))))
        return itertools.chain.from_iterable(ends)

    def count(self, text: str) -> tuple[int, float]:
        """Pieces and score of a whole text; an empty one has none."""
        if not text:
            return 0, 0.0
        marked = SPACE + text.replace(" ", SPACE)
        words = _WORDS.findall(marked) if self.by_word else [marked]
        found = list(map(self.known.__getitem__, words))
        return sum(n for n, _ in found), sum(score for _, score in found)


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document: ``doc_id, n_tokens, score``. A NULL text counts as empty; repeated rows repeat."""
    names, kinds = ["doc_id", "n_tokens", "score"], [pa.int64(), pa.int64(), pa.float64()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(read_pieces(model_file))
        for batch in batches:
            found = [counter.count(text.as_py() or "") for text in batch.column(1)]
            columns = [batch.column(0), [n for n, _ in found], [s for _, s in found]]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, "doc_id long, n_tokens long, score double")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the scores of the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
