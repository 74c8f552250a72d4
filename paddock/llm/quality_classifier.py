"""Quality scores from random-indexing word vectors and a small neural network.

Every token bucket has a fixed sparse random index vector. A bucket's context vector
is the sum of the index vectors found next to it anywhere in the corpus. A document is
the mean of its tokens' context vectors, from which a two-layer network in numpy
predicts the label; a temperature fitted on rows kept out of training calibrates it.

A word gives two tokens: itself, and its shape (letters, digits and signs in runs, or
a mark that it repeats the word before), since rare words say most by their shape.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.pieces import WordCache, in_slices, kept_cache

BUCKETS, SIZE, MARKS = 1 << 14, 32, 2
REPEATED = 1
_RUNS = ((re.compile(r"[^\W\d_]*[^\W\d_A-ZÀ-Þ][^\W\d_]*"), "a"), (re.compile(r"[A-ZÀ-Þ]+"), "A"), (re.compile(r"\d+"), "0"), (re.compile(r"(.)\1+"), r"\1"))


def _bucket(token: str) -> int:
    return 2 + xxhash.xxh32_intdigest(token.encode("utf-8", "replace")) % (BUCKETS - 2)


def _shape(word: str) -> str:
    """A word's runs of letters, capitals, digits and signs."""
    letters = word.rstrip(".,")
    if letters.isalpha():
        return ("A" if letters.isupper() else "a") + word[len(letters):][:1]
    for run, sign in _RUNS:
        word = run.sub(sign, word)
    return word[:12]


def _tokens(word: str) -> int:
    """Buckets of a word and of its shape, in one number."""
    return _bucket(word) * BUCKETS + _bucket("\x00" + _shape(word))


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the few entries of each bucket's index vector."""
    rng = np.random.default_rng(11)
    return rng.integers(0, SIZE, (BUCKETS, MARKS)), rng.choice([-1.0, 1.0], (BUCKETS, MARKS))


def _word_cache() -> WordCache:
    return kept_cache("quality", lambda: WordCache(_tokens))


def _token_rows(text: str | None, cache: WordCache) -> np.ndarray:
    """(words, 2) buckets of a text; empty for NULL."""
    words = (text or "").split()
    codes = np.fromiter(map(cache.__getitem__, words), np.int64, len(words))
    rows = np.stack([codes // BUCKETS, codes % BUCKETS], 1)
    rows[1:][codes[1:] == codes[:-1]] = REPEATED
    return rows


def context_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Context vectors of all buckets over every text of ``docs``, scaled to length 1.

    Each task adds up its texts in one table of fixed size; the result has that size
    too, whatever the corpus holds. Buckets that never occur are zero.
    """
    names = [f"v{i}" for i in range(SIZE)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = _index_vectors()
        cache = _word_cache()
        table = np.zeros(BUCKETS * SIZE)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for at in range(0, len(texts), 500):
                gap = np.zeros((1, 2), np.int64)
                rows = np.concatenate([part for t in texts[at:at + 500] for part in (_token_rows(t, cache), gap)])
                for column in rows.T:
                    for own, near in ((column[1:], column[:-1]), (column[:-1], column[1:])):
                        both = (own > 0) & (near > 0)
                        own, near = own[both], near[both]
                        for mark in range(MARKS):
                            table += np.bincount(own * SIZE + places[near, mark], signs[near, mark], BUCKETS * SIZE)
        table = table.reshape(BUCKETS, SIZE)
        used = np.flatnonzero(table.any(1))
        if len(used):
            yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(c) for c in table[used].T]], ["bucket", *names])

    sums = docs.select(text).mapInArrow(add_up, "bucket long, " + ", ".join(f"{n} double" for n in names))
    found = sums.groupBy("bucket").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    vectors = np.zeros((BUCKETS, SIZE), np.float32)
    values = found[names].to_numpy(float)
    vectors[found["bucket"].to_numpy(int)] = values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-9)
    return vectors


def _pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """Mean vector of the words, mean vector of the shapes, and the log of the length."""
    rows = _token_rows(text, _word_cache())
    if not len(rows):
        return np.zeros(2 * SIZE + 1, np.float32)
    return np.concatenate([vectors[rows[:, 0]].mean(0), vectors[rows[:, 1]].mean(0), [np.log1p(len(rows)) / 10]]).astype(np.float32)


def document_vector(text: Column, vectors: np.ndarray) -> Column:
    """The pooled vector of each whole text, as an array of floats."""
    def pool(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([_pooled(t, vectors) for t in in_slices(texts)], pa.list_(pa.float32()))

    return F.arrow_udf(pool, "array<float>")(text)


@dataclass
class QualityModel:
    """Context vectors, network weights and the calibration temperature."""

    vectors: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -30, 30)))

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        centre, scale, w1, b1, w2, b2 = self.weights
        return np.maximum(((pooled - centre) / scale) @ w1 + b1, 0) @ w2 + b2


def train(vectors: np.ndarray, pooled: np.ndarray, labels: np.ndarray, hidden: int = 32, steps: int = 3000, seed: int = 5) -> QualityModel:
    """Fit the network on four fifths of the rows and its temperature on the rest.
    Without rows of both labels, every score is the share of label 1 (0.5 if none)."""
    rng = np.random.default_rng(seed)
    width, share = pooled.shape[1], (labels.sum() + 1) / (len(labels) + 2)
    centre, scale = (pooled.mean(0), pooled.std(0) + 1e-3) if len(pooled) else (np.zeros(width), np.ones(width))
    weights = [rng.standard_normal((width, hidden)) / np.sqrt(width), np.zeros(hidden), rng.standard_normal(hidden) / np.sqrt(hidden), np.zeros(1)]
    model = QualityModel(vectors, [centre, scale, *weights])
    if len(set(labels.tolist())) < 2:
        model.weights[4:] = [np.zeros(hidden), np.log([share / (1 - share)])]
        return model
    order = rng.permutation(len(labels))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    x = (pooled - centre) / scale
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = used[rng.integers(0, len(used), 256)]
        inside = x[rows] @ weights[0] + weights[1]
        active = np.maximum(inside, 0)
        wrong = (1 / (1 + np.exp(-np.clip(active @ weights[2] + weights[3], -30, 30))) - labels[rows]) / len(rows)
        back = np.outer(wrong, weights[2]) * (inside > 0)
        gradients = [x[rows].T @ back + 1e-4 * weights[0], back.sum(0), active.T @ wrong + 1e-4 * weights[2], wrong.sum(keepdims=True)]
        for w, g, m, v in zip(weights, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.01 * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)

    def loss(temperature: float) -> float:
        odds = model.logits(pooled[held]) / temperature
        return float(np.mean(np.logaddexp(0, np.where(labels[held] == 1, -odds, odds))))

    if len(held):
        model.temperature = float(min(np.geomspace(0.5, 10, 60), key=loss))
    return model


def fit(docs: DataFrame, labelled: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality", most_rows: int = 20_000) -> QualityModel:
    """Context vectors from all of ``docs``, and a network trained on at most ``most_rows``
    of the rows of ``labelled`` (key, label), picked by a hash of the key."""
    vectors = context_vectors(docs, text)
    sample = (labelled.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(label).alias("_label"))
              .dropDuplicates(["_key"]).orderBy(F.xxhash64("_key"), "_key").limit(most_rows))
    rows = (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(sample), "_key")
            .select("_key", "_label", document_vector(F.col("_text"), vectors).alias("pooled")).toPandas().sort_values("_key"))
    pooled = np.array(rows["pooled"].tolist(), float).reshape(-1, 2 * SIZE + 1)
    return train(vectors, pooled, rows["_label"].to_numpy(float))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The calibrated probability that a whole text has label 1. NULL and empty texts
    get the score of a text without words."""
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            pooled = np.array([_pooled(t, model.vectors) for t in in_slices(texts)], float).reshape(-1, 2 * SIZE + 1)
            yield pa.array(model.probability(pooled), pa.float64())

    return F.arrow_udf(score, "double")(text)
