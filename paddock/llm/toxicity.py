"""Toxicity of texts and the sentences it comes from, learned from document labels alone.

A document is a bag of sentences. Each sentence has a probability of being toxic, from the
weights of its words; the document is toxic if at least one of them is, so the
probabilities are combined by noisy-or. Training needs no labels of sentences: the error
of a document reaches each sentence in proportion to its part in the document's score.

A sentence ends after a word that ends in a full stop, exclamation or question mark, or
after ``LONGEST`` words. Words count without capitals and outer punctuation.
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

BITS, LONGEST = 18, 50
BUCKETS, MASK = 1 << BITS, (1 << BITS) - 1
#: Besides itself, a word has beginnings of so many letters, which it shares with its inflections.
BEGINNINGS = (4, 7)
#: The log odds of a sentence in which no word says anything.
BIAS = -8.0
RESULT = "struct<score:double,sentences:array<struct<start:int,end:int,score:double>>>"
_WORD = re.compile(r"\S+")
_SIGNS = re.compile(r"[\W\d_]+")


def _code(word: str) -> int:
    """The buckets of a word and of its beginnings, and whether it ends a sentence, in one number."""
    letters = _SIGNS.sub("", word).lower() or word
    code = 0
    for part in (letters, *(f"{letters[:size]}-{size}" for size in BEGINNINGS)):
        code = code << BITS | xxhash.xxh32_intdigest(part.encode("utf-8", "replace")) & MASK
    return code << 1 | (word.rstrip("\"')]")[-1:] in (".", "!", "?"))


def _buckets(codes: np.ndarray) -> list[np.ndarray]:
    return [codes >> 1 + BITS * i & MASK for i in range(len(BEGINNINGS) + 1)]


def word_codes(text: str | None) -> np.ndarray:
    """One number per word of a text; none for NULL."""
    codes, words = kept_cache("toxicity", lambda: WordCache(_code)), (text or "").split()
    return np.fromiter(map(codes.__getitem__, words), np.int64, len(words))


def sentence_starts(codes: np.ndarray) -> np.ndarray:
    """Numbers of the words that begin a sentence."""
    if not len(codes):
        return np.zeros(0, np.int64)
    starts = np.r_[0, np.flatnonzero(codes[:-1] & 1) + 1]
    sizes = np.diff(np.r_[starts, len(codes)])
    parts = -(-sizes // LONGEST)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.repeat(starts, parts) + within * LONGEST


@dataclass
class ToxicityModel:
    """A weight per word bucket, and the log odds of a sentence without known words."""

    weights: np.ndarray
    bias: float

    def sentence_odds(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The log odds of each sentence."""
        return np.add.reduceat(sum(self.weights[own] for own in _buckets(codes)), starts, dtype=np.float64) + self.bias


def noisy_or(log_odds: np.ndarray) -> float:
    """The probability that at least one sentence is toxic; 0 without sentences."""
    return float(-np.expm1(-np.logaddexp(0, log_odds).sum()))


def _evidence(texts: list[np.ndarray], labels: np.ndarray, errors: float = 3.0) -> np.ndarray:
    """How much likelier each bucket is in toxic documents than in others: the log odds less
    ``errors`` standard errors, and 0 where nothing is left of them."""
    holding = np.zeros((2, BUCKETS))
    for codes, label in zip(texts, labels):
        holding[int(label == 1), np.unique(np.concatenate(_buckets(codes)))] += 1
    clean, toxic = holding + 0.5
    odds = np.log(toxic / ((labels == 1).sum() + 1)) - np.log(clean / ((labels != 1).sum() + 1))
    return np.maximum(odds - errors * np.sqrt(1 / toxic + 1 / clean), 0).astype(np.float32)


def train(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 10, batch: int = 64, seed: int = 7) -> ToxicityModel:
    """Fit word weights to word codes per document and document labels. They start from what
    each word says on its own, are never negative, and only words with some evidence take
    part. A fifth of the documents is set aside to calibrate the scores. Without toxic rows
    every sentence is held to be harmless."""
    rng = np.random.default_rng(seed)
    used = rng.permutation([i for i, codes in enumerate(texts) if len(codes)]).astype(int)
    aside, used = used[:len(used) // 5], used[len(used) // 5:]
    if not labels[used].any():
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -30.0)
    model = ToxicityModel(_evidence([texts[i] for i in used], labels[used]), BIAS)
    known, squares, steps = model.weights > 0, np.ones(BUCKETS), epochs * -(-len(used) // batch)
    for step in range(steps):
        picked = rng.choice(used, min(batch, len(used)), replace=False)
        codes, first, documents = _joined([texts[i] for i in picked])
        odds = model.sentence_odds(codes, first)
        # Noisy-or: a toxic document pushes its sentences up by their share in its score.
        harmless = np.add.reduceat(np.logaddexp(0, odds), documents)
        push = np.where(labels[picked] == 1, 1 / np.expm1(np.clip(harmless, 1e-9, 50)), -1.0)
        push = np.repeat(push, np.diff(np.r_[documents, len(first)])) / (1 + np.exp(-odds))
        per_word = np.repeat(push, np.diff(np.r_[first, len(codes)]))
        gradient = sum(np.bincount(own, per_word, BUCKETS) for own in _buckets(codes)) * known
        own = np.flatnonzero(gradient)
        gradient = gradient[own] - 0.02 * model.weights[own]
        squares[own] += gradient ** 2
        model.weights[own] = np.maximum(model.weights[own] + 0.1 * (1 - step / steps) * gradient / np.sqrt(squares[own]), 0)
    return _calibrated(model, [texts[i] for i in aside], labels[aside])


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The codes of several texts in one array, where their sentences start in it, and where
    each text starts among the sentences."""
    starts, sizes = [sentence_starts(codes) for codes in texts], np.cumsum([0, *map(len, texts)])
    first = np.concatenate([own + offset for own, offset in zip(starts, sizes)])
    return np.concatenate(texts), first, np.cumsum([0, *map(len, starts)])[:-1]


def _calibrated(model: ToxicityModel, texts: list[np.ndarray], labels: np.ndarray) -> ToxicityModel:
    """The model with the scale of its weights and the bias that make the labels likeliest."""
    if not (labels == 1).any():
        return model
    codes, first, documents = _joined(texts)
    said = model.sentence_odds(codes, first) - model.bias

    def loss(setting: tuple[float, float]) -> float:
        harmless = np.maximum(np.add.reduceat(np.logaddexp(0, setting[0] * said + setting[1]), documents), 1e-4)
        return float(np.where(labels == 1, -np.log(-np.expm1(-harmless)), harmless).mean())

    scale, bias = min(((scale, bias) for scale in np.arange(0.5, 4, 0.25) for bias in np.arange(-16, -4, 0.5)), key=loss)
    return ToxicityModel((model.weights * scale).astype(np.float32), float(bias))


def fit(docs: DataFrame, labelled: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic", most_rows: int = 8_000) -> ToxicityModel:
    """A model trained on whole texts of at most ``most_rows`` rows of ``labelled`` (key,
    label), picked by a hash of the key."""
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([word_codes(t) for t in in_slices(texts)], pa.list_(pa.int64()))

    sample = (labelled.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(label).alias("_label"))
              .dropDuplicates(["_key"]).orderBy(F.xxhash64("_key"), "_key").limit(most_rows))
    rows = (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(sample), "_key")
            .select("_key", "_label", F.arrow_udf(coded, "array<long>")("_text").alias("codes")).toArrow().sort_by("_key"))
    codes = [own.values.to_numpy() for own in rows["codes"]]
    return train(codes, rows["_label"].to_numpy().astype(float))


def toxicity(text: Column, model: ToxicityModel, at_least: float = 0.5) -> Column:
    """A struct of the probability that a whole text is toxic, and the sentences that are
    so with probability ``at_least``: start and end (characters, end exclusive) and score.
    NULL and empty texts have score 0 and no sentences."""
    least = np.log(at_least / (1 - at_least))

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = []
            for whole in in_slices(texts):
                codes = word_codes(whole)
                starts = sentence_starts(codes)
                odds = model.sentence_odds(codes, starts) if len(codes) else np.zeros(0)
                found.append({"score": noisy_or(odds), "sentences": _located(whole, len(codes), starts, odds, least)})
            yield pa.array(found, pa.struct([("score", pa.float64()), ("sentences", pa.list_(pa.struct(
                [("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))]))

    return F.arrow_udf(score, RESULT)(text)


def _located(text: str | None, words: int, starts: np.ndarray, odds: np.ndarray, least: float) -> list[dict]:
    """Where the sentences stand whose log odds reach ``least``."""
    picked = np.flatnonzero(odds >= least)
    if not len(picked):
        return []
    spans, ends = [m.span() for m in _WORD.finditer(text)], np.r_[starts[1:], words]
    return [{"start": spans[starts[i]][0], "end": spans[ends[i] - 1][1], "score": float(1 / (1 + np.exp(-odds[i])))} for i in picked]
