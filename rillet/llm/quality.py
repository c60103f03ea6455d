"""Document quality from random-indexing word vectors and a small neural network.

Every word unit owns a sparse random index vector. A unit's word vector is its
own index vector plus the index vectors of the units it stood beside in the
training texts. A document is the mean of its words' vectors; a two-layer
network turns that into a probability, calibrated by a temperature.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import WordTable, texts

#: Rows of the word-vector table: spellings first, then shapes, then shapes of words that repeat the one before.
SPELLINGS, SHAPES = 8192, 2048
UNITS = SPELLINGS + 2 * SHAPES
DIMENSIONS = 64
_PUNCTUATION = b".,;:!?\"'()"
#: Stands for each byte in a word's shape: a, A, 0, or the sign itself; all non-ASCII bytes count as letters.
_SIGNS = bytes(
    ord("a") if b >= 128 or chr(b).islower() else ord("A") if chr(b).isupper() else ord("0") if chr(b).isdigit() else b
    for b in range(256)
)


def _describe(word: bytes) -> tuple[int, int]:
    """Rows of a word's spelling and of its shape: the kinds of sign in it, in order of first use."""
    shape = bytes(dict.fromkeys(word.translate(_SIGNS)))
    spelling = word.strip(_PUNCTUATION).lower()
    return xxhash.xxh64_intdigest(spelling, 3) % SPELLINGS, SPELLINGS + xxhash.xxh64_intdigest(shape, 5) % SHAPES


class Units:
    """Counts a text's word units."""

    def __init__(self) -> None:
        self.table = WordTable(_describe, (np.int32, np.int32))

    def of(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Spelling row and shape row of every word; a word equal to the one before has a shape row of its own."""
        rows = self.table.rows(text.split())
        spelling, shape = (c[rows] for c in self.table.columns)
        if len(rows) > 1:
            shape[1:][rows[1:] == rows[:-1]] += SHAPES
        return spelling, shape

    def counts(self, text: bytes) -> tuple[np.ndarray, int]:
        spelling, shape = self.of(text)
        return np.bincount(spelling, minlength=UNITS) + np.bincount(shape, minlength=UNITS), len(shape)


@functools.cache
def shared_units() -> Units:
    """One word table per Python worker, so later tasks find the words of earlier ones."""
    return Units()


def word_vectors(sample: list[bytes], seed: int) -> np.ndarray:
    """Random indexing over the texts: own index vector plus the mean index vector of neighbouring shapes."""
    rng = np.random.default_rng(seed)
    index = rng.choice(np.array([-1, 0, 1], np.float32), (UNITS, DIMENSIONS), p=[0.05, 0.9, 0.05])
    beside, seen, units = np.zeros_like(index), np.zeros(UNITS, np.float32), Units()
    for text in sample:
        spelling, shape = units.of(text)
        for rows in (spelling, shape):
            for here, there in ((rows[1:], shape[:-1]), (rows[:-1], shape[1:])):
                pairs, times = np.unique(here.astype(np.int64) * UNITS + there, return_counts=True)
                np.add.at(beside, pairs // UNITS, index[pairs % UNITS] * times[:, None].astype(np.float32))
                np.add.at(seen, pairs // UNITS, times)
    return index + beside / np.maximum(seen, 1)[:, None]


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, the network's weights, and the temperature."""

    vectors: np.ndarray
    middle: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def pooled(self, text: bytes, units: Units) -> np.ndarray:
        """A text's mean word vector; zero where it has no words."""
        counts, n = units.counts(text)
        some = np.flatnonzero(counts)
        return counts[some].astype(np.float32) @ self.vectors[some] / max(n, 1)

    def score(self, pooled: np.ndarray) -> np.ndarray:
        """Calibrated probability of label 1 for rows of pooled vectors."""
        a, b, c, d = self.weights
        out = np.tanh((pooled - self.middle) / self.spread @ a + b) @ c + d
        return 1 / (1 + np.exp(-np.clip(out / self.temperature, -40, 40)))


def _train(x: np.ndarray, y: np.ndarray, hidden: int, epochs: int, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
    """Two-layer network by Adam on the mean log loss with a little weight decay."""
    w = [rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 1 / np.sqrt(hidden), hidden), np.zeros(())]
    first, second, step = [np.zeros_like(v) for v in w], [np.zeros_like(v) for v in w], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
            h = np.tanh(x[rows] @ w[0] + w[1])
            error = (1 / (1 + np.exp(-(h @ w[2] + w[3]))) - y[rows]) / len(rows)
            back = np.outer(error, w[2]) * (1 - h * h)
            slopes = [x[rows].T @ back + 1e-4 * w[0], back.sum(0), h.T @ error + 1e-4 * w[2], error.sum()]
            step += 1
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.99 * second[i] + 0.01 * slope * slope
                w[i] = w[i] - 0.01 * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    return tuple(w)


def fit_quality(docs: DataFrame, labels: DataFrame, *, max_texts: int = 6000, seed: int = 5) -> QualityModel:
    """Learn ``quality`` (0 or 1) from at most ``max_texts`` labelled documents, picked by a hash of doc_id.

    ``labels`` has doc_id and quality; rows with a null in either are left out
    and repeated ones count once. A fifth of the texts sets the temperature.
    With no labelled text, or one label only, all scores are that label's share.
    """
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(max_texts)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas().sort_values("doc_id")
    sample = [(t or "").encode("utf-8", "replace") for t in rows["text"]]
    y = rows["quality"].to_numpy(np.float64)
    rng, units = np.random.default_rng(seed), Units()
    vectors = word_vectors(sample, seed)
    zero, one = np.zeros(DIMENSIONS), np.ones(DIMENSIONS)
    share = (y.sum() + 1) / (len(y) + 2)
    constant = (np.zeros((DIMENSIONS, 1)), np.zeros(1), np.zeros(1), np.array(np.log(share / (1 - share))))
    model = QualityModel(vectors, zero, one, constant)
    if len(np.unique(y)) < 2:
        return model
    x = np.stack([model.pooled(t, units) for t in sample])
    middle, spread = x.mean(0), x.std(0) + 1e-3
    order = rng.permutation(len(y))
    kept, rest = order[len(y) // 5 :], order[: len(y) // 5]
    model = QualityModel(vectors, middle, spread, _train((x[kept] - middle) / spread, y[kept], 24, 60, rng))

    def loss(temperature: float) -> float:
        p = np.clip(QualityModel(vectors, middle, spread, model.weights, temperature).score(x[rest]), 1e-9, 1 - 1e-9)
        return -float(np.mean(y[rest] * np.log(p) + (1 - y[rest]) * np.log(1 - p)))

    best = min(np.geomspace(0.5, 8, 33).tolist(), key=loss) if len(rest) else 1.0
    return QualityModel(vectors, middle, spread, model.weights, best)


def _scored(docs: DataFrame, model: QualityModel, finish, schema) -> DataFrame:
    """Map every batch with its scores; the text's column is found by name."""
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = shared_units()
        for batch in batches:
            pooled = [shared.value.pooled(t, units) for t in texts(batch, place)]
            yield finish(batch, shared.value.score(np.stack(pooled)) if pooled else np.zeros(0))

    return docs.mapInArrow(work, schema)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row; score is the probability of good quality. Null texts count as empty."""

    def finish(batch: pa.RecordBatch, score: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([batch.column(0), pa.array(score, pa.float64())], names=["doc_id", "score"])

    return _scored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), model, finish, "doc_id long, score double")


def keep_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns, in one pass."""

    def finish(batch: pa.RecordBatch, score: np.ndarray) -> pa.RecordBatch:
        return batch.filter(pa.array(score >= threshold))

    return _scored(docs, model, finish, docs.schema)
