"""Document quality score from a small byte-level convolutional network in numpy.

The network reads the whole text as UTF-8 bytes. Filters eight bytes wide stand at every
fourth byte; each also sees whether its eight bytes occurred up to 24 bytes before, which
tells repetition. Filter answers are max-pooled inside overlapping chunks of 256 bytes that
cover the document, and the mean and the maximum over its chunks give one probability.

Training is bounded: at most ``max_rows`` labelled documents of at most ``max_bytes`` each, picked by
a hash of their id. They are learnt from whole. Scoring has no bound.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WIDTH, STEP, ECHO_LAGS = 8, 4, range(1, 25)
HALF_CHUNK = 32  # filter positions in half a chunk: 128 bytes
PIECE = 2 * HALF_CHUNK * STEP
FILTERS = 16
THRESHOLD = 0.3


@dataclass
class QualityNetwork:
    """Weights: ``kernel[offset, byte, filter]``, ``echo[filter]``, ``bias[filter]`` and the output layer."""

    kernel: np.ndarray
    echo: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: float

    def probability(self, text: bytes | None) -> float:
        pooled = pool_chunks(self.responses(*window_inputs(text or b"")))
        return _sigmoid(np.concatenate([pooled.mean(0), pooled.max(0)]) @ self.output + self.offset)

    def responses(self, codes: np.ndarray, echoes: np.ndarray) -> np.ndarray:
        """Filter answers per position; ``codes`` has the byte at each offset of each position."""
        total = self.bias + echoes[..., None] * self.echo
        for j in range(WIDTH):
            total += self.kernel[j].take(codes[j], axis=0)
        return np.maximum(total, 0, out=total)


def _sigmoid(z: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def window_inputs(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bytes under every filter position (offset by position) and the repetition flag of each position."""
    positions = max(2 * HALF_CHUNK, -(-max(len(text) - WIDTH, 0) // STEP) + 1)
    padded = text + bytes(positions * STEP + WIDTH - len(text))
    raw = np.frombuffer(padded, np.uint8)
    codes = np.stack([raw[j : j + positions * STEP : STEP] for j in range(WIDTH)])
    words = np.ndarray((len(padded) - WIDTH + 1,), np.uint64, padded, strides=(1,))
    here, echoes = words[: positions * STEP : STEP].copy(), np.zeros(positions, np.float32)
    real = -(-len(text) // STEP)  # padding is no repetition
    for lag in ECHO_LAGS:
        first = -(-lag // STEP)
        before = words[first * STEP - lag : positions * STEP - lag : STEP]
        echoes[first:real] = np.maximum(echoes[first:real], (here[first:] == before)[: max(real - first, 0)])
    return codes, echoes


def pool_chunks(responses: np.ndarray) -> np.ndarray:
    """Maxima over chunks of two halves each; neighbouring chunks share a half."""
    starts = np.arange(0, len(responses), HALF_CHUNK)
    halves = np.maximum.reduceat(responses, starts, axis=0)
    return np.maximum(halves[:-1], halves[1:])


def training_pieces(text: bytes) -> list[bytes]:
    """The pieces that make up a text, one after another; a short text is one piece."""
    return [text[s : s + PIECE + WIDTH] for s in range(0, max(len(text) - WIDTH, 1), PIECE)]


def train_network(documents: list[list[bytes]], labels: list[int], steps: int = 480, seed: int = 7) -> QualityNetwork:
    """Fit the network with AdaGrad on the pieces of each document; without both labels it scores by their share."""
    rng = np.random.default_rng(seed)
    target = np.asarray(labels, np.float32)
    net = QualityNetwork(
        rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.3, 2 * FILTERS).astype(np.float32),
        0.0,
    )
    if not len(target) or target.min() == target.max():
        net.output[:] = 0
        net.offset = 0.0 if not len(target) else (4.0 if target[0] else -4.0)
        return net
    inputs = []
    for pieces in documents:
        windows = [window_inputs(p) for p in pieces]
        inputs.append((np.stack([c[:, : 2 * HALF_CHUNK] for c, _ in windows], 1), np.stack([e[: 2 * HALF_CHUNK] for _, e in windows])))
    squares = [np.full_like(p, 1e-6) for p in (net.kernel, net.echo, net.bias, net.output, np.zeros(1))]
    batches = max(1, len(target) // 32)
    for _ in range(-(-steps // batches)):
        for ids in np.array_split(rng.permutation(len(target)), batches):
            counts = np.array([inputs[i][1].shape[0] for i in ids])
            codes = np.concatenate([inputs[i][0] for i in ids], 1)
            echoes = np.concatenate([inputs[i][1] for i in ids])
            gradients = _gradients(net, codes, echoes, counts, target[ids])
            for k, (name, g) in enumerate(zip(("kernel", "echo", "bias", "output", "offset"), gradients, strict=True)):
                squares[k] += g * g
                change = 0.05 * g / np.sqrt(squares[k])
                setattr(net, name, getattr(net, name) - (change if name != "offset" else float(change[0])))
    return net


def _gradients(net: QualityNetwork, codes, echoes, counts, target):
    responses = net.responses(codes, echoes)
    best = responses.argmax(1)
    pooled = responses.max(1)
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    mean = np.add.reduceat(pooled, starts) / counts[:, None]
    most = np.maximum.reduceat(pooled, starts)
    features = np.concatenate([mean, most], 1)
    error = (_sigmoid(features @ net.output + net.offset) - target) / len(target)
    document = np.repeat(np.arange(len(target)), counts)
    back = (error / counts)[document, None] * net.output[:FILTERS]
    back = back + error[document, None] * net.output[FILTERS:] * (pooled == most[document])
    back = (back * (pooled > 0)).astype(np.float32)
    kernel, row, column = np.zeros_like(net.kernel), np.arange(len(best))[:, None], np.arange(FILTERS)[None, :]
    for j in range(WIDTH):
        np.add.at(kernel[j], (codes[j][row, best], np.broadcast_to(column, best.shape)), back)
    return kernel, (back * echoes[row, best]).sum(0), back.sum(0), features.T @ error, np.array([error.sum()])


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are never learnt from; a NULL id counts as the text ``""``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 3000, max_bytes: int = 200_000) -> QualityNetwork:
    """Train on at most ``max_rows`` labelled documents outside the held-out fifth, each of at most ``max_bytes``.

    Rows without an id or label are skipped, and so are longer texts. Of documents that share an id, one
    is learnt from, so no more than ``max_rows`` texts reach the driver.
    """
    chosen = (
        labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
        .filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).filter(F.octet_length("text") <= max_bytes)
    one_of_id = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"), "text")
    labelled = texts.join(F.broadcast(chosen), "doc_id").withColumn("_copy", F.row_number().over(one_of_id)).filter("_copy = 1")
    rows = labelled.select("doc_id", "quality", "text").collect()
    rows.sort(key=lambda r: r["doc_id"])
    return train_network([training_pieces(bytes(r["text"])) for r in rows], [r["quality"] for r in rows])


def quality_probability(network: QualityNetwork, text: Column) -> Column:
    """Probability that a text is good, over all of its bytes; a NULL text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: float(network.probability(bytes(x))))

    return score(F.coalesce(text, F.lit("")).cast("binary"))


def score_documents(docs: DataFrame, network: QualityNetwork) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted`` (1 from ``THRESHOLD`` on). Repeated rows repeat."""
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_probability(network, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones outside the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return score_documents(docs, fit_quality(docs, labels))
