"""Language identification with a recurrent network over bytes.

A bidirectional gated recurrent network reads the bytes of each word, labels every
byte position with a language, and a document's probabilities are the mean over all
its positions. It is trained here in numpy by backpropagation through time.

The network starts afresh at each white space, so a word's labels don't depend on
where it stands. Each worker process therefore reads a word once and looks it up
from then on, which makes whole texts of any length affordable.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from sys import getsizeof

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.pieces import WordCache, forget_words

UNDETERMINED = "und"
HIDDEN = 16
#: Longer words are read in windows of so many bytes, and so many windows at once.
WINDOW, AT_ONCE = 32, 2048
PADDING, START = 256, 257
LETTER = regex.compile(r"\p{L}").search


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _cut(words: list[str]) -> tuple[list[bytes], np.ndarray]:
    """The bytes of all words in windows, and the number of the word that each belongs to."""
    rows, owners = [], []
    for i, word in enumerate(words):
        data = word.encode("utf-8", "replace")
        for at in range(0, max(1, len(data)), WINDOW):
            rows.append(data[at:at + WINDOW])
            owners.append(i)
    return rows, np.array(owners)


def _coded(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes per window (time, window), padded; and the windows' lengths."""
    lengths = np.array([len(r) for r in rows])
    codes = np.full((len(rows), max(1, lengths.max(initial=1))), PADDING, np.int64)
    codes[np.arange(codes.shape[1]) < lengths[:, None]] = np.frombuffer(b"".join(rows), np.uint8)
    return codes.T, lengths


def _mirrored(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each window's positions in reverse order; padding stays at the end."""
    time = np.arange(len(values))[:, None]
    source = np.where(time < lengths, lengths - 1 - time, time)
    return np.take_along_axis(values, source if values.ndim == 2 else source[..., None], 0)


def _read(inputs: np.ndarray, table: np.ndarray, recur: np.ndarray, keep: bool = False):
    """States after each position; with ``keep``, also what the backward pass needs."""
    size = recur.shape[0]
    state = np.zeros((inputs.shape[1], size), table.dtype)
    states, kept = np.empty((*inputs.shape, size), table.dtype), []
    for t, codes in enumerate(inputs):
        given, carried = table[codes], state @ recur
        gates = _sigmoid(given[:, :2 * size] + carried[:, :2 * size])
        update, reset = gates[:, :size], gates[:, size:]
        fresh = np.tanh(given[:, 2 * size:] + reset * carried[:, 2 * size:])
        if keep:
            kept.append((state, update, reset, fresh, carried[:, 2 * size:]))
        state = fresh + update * (state - fresh)
        states[t] = state
    return (states, kept) if keep else states


def _learn_back(inputs: np.ndarray, kept: list, errors: np.ndarray, recur: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input table and the recurrent weights, back through time."""
    size = recur.shape[0]
    table_gradient, recur_gradient = np.zeros((rows, 3 * size), recur.dtype), np.zeros_like(recur)
    later = np.zeros_like(errors[0])
    for t in range(len(inputs) - 1, -1, -1):
        before, update, reset, fresh, carried = kept[t]
        error = errors[t] + later
        to_fresh = error * (1 - update) * (1 - fresh ** 2)
        to_update = error * (before - fresh) * update * (1 - update)
        to_reset = to_fresh * carried * reset * (1 - reset)
        np.add.at(table_gradient, inputs[t], np.hstack([to_update, to_reset, to_fresh]))
        through = np.hstack([to_update, to_reset, to_fresh * reset])
        recur_gradient += before.T @ through
        later = error * update + through @ recur.T
    return table_gradient, recur_gradient


@dataclass
class LanguageModel:
    """Weights of both reading directions and of the output layer, and the labels."""

    languages: list[str]
    weights: list[np.ndarray]

    def word_totals(self, words: list[str]) -> np.ndarray:
        """Per word: its position probabilities summed by language, then its length."""
        forward, forward_recur, backward, backward_recur, output, bias = self.weights
        totals = np.zeros((len(words), len(self.languages) + 1), np.float32)
        rows, owners = _cut(words)
        order = sorted(range(len(rows)), key=lambda i: len(rows[i]))
        for at in range(0, len(order), AT_ONCE):
            part = order[at:at + AT_ONCE]
            codes, lengths = _coded([rows[i] for i in part])
            there = np.arange(len(codes))[:, None] < lengths
            back = _mirrored(_read(_mirrored(codes, lengths), backward, backward_recur), lengths)
            odds = np.exp(_read(codes, forward, forward_recur) @ output[:HIDDEN] + back @ output[HIDDEN:] + bias)
            odds *= (there / odds.sum(2))[..., None]
            np.add.at(totals, owners[part], np.column_stack([odds.sum(0), lengths]).astype(np.float32))
        return totals


def train(words: list[str], labels: list[str], steps: int = 600, batch: int = 256, seed: int = 3) -> LanguageModel:
    """Fit a model to words with the language of the document they come from. Without
    words there is no language to learn, and the model finds none."""
    if not words:
        return LanguageModel([], [])
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    targets = np.array([languages.index(x) for x in labels])
    rows, wide = START, 3 * HIDDEN
    shapes = [(rows, wide), (HIDDEN, wide), (rows, wide), (HIDDEN, wide), (2 * HIDDEN, len(languages)), (len(languages),)]
    weights = [(rng.standard_normal(s) * 0.25).astype(np.float32) for s in shapes]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        picked = rng.integers(0, len(words), batch)
        rows_read, owners = _cut([words[i] for i in picked])
        codes, lengths = _coded(rows_read)
        there = (np.arange(len(codes))[:, None] < lengths)[..., None]
        mirrored = _mirrored(codes, lengths)
        ahead, kept_ahead = _read(codes, weights[0], weights[1], keep=True)
        back, kept_back = _read(mirrored, weights[2], weights[3], keep=True)
        states = np.concatenate([ahead, _mirrored(back, lengths)], 2)
        scores = states @ weights[4] + weights[5]
        odds = np.exp(scores - scores.max(2, keepdims=True))
        wrong = (odds / odds.sum(2, keepdims=True) - np.eye(len(languages), dtype=np.float32)[targets[picked][owners]]) * there / there.sum()
        to_states = (wrong @ weights[4].T).astype(np.float32)
        gradients = [
            *_learn_back(codes, kept_ahead, to_states[..., :HIDDEN], weights[1], rows),
            *_learn_back(mirrored, kept_back, _mirrored(to_states[..., HIDDEN:], lengths), weights[3], rows),
            np.tensordot(states, wrong, ((0, 1), (0, 1))), wrong.sum((0, 1))]
        rate = 0.02 * (1 - step / (steps + 1)) + 1e-4
        for w, g, m, v in zip(weights, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return LanguageModel(languages, weights)


def training_words(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                   docs_per_language: int = 300, words_per_doc: int = 150, word_chars: int = 128) -> pd.DataFrame:
    """A bounded sample of labelled words: at most ``docs_per_language`` documents of each
    language, picked by a hash of their key, and ``words_per_doc`` words of each, from a place
    that the hash decides. Longer words are learned from by their first ``word_chars``
    characters. Rows without a label, key or text are left out.

    The first documents by hash are found in parts of each language and then among these, so
    that no task ranks a common language alone."""
    known = labelled.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text")).where(
        F.col("key").isNotNull() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    thinned = known.select("lang", "key", F.xxhash64("key").alias("dice")).withColumn("part", F.pmod("dice", F.lit(61)))
    for group in (["lang", "part"], ["lang"]):
        first = Window.partitionBy(*group).orderBy("dice", "key")
        thinned = thinned.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= docs_per_language)
    picked = F.broadcast(thinned.select("key").distinct())
    words = F.split(F.lower("text"), r"\s+")
    start = F.pmod(F.xxhash64("key"), F.greatest(F.lit(1), F.size(words) - words_per_doc)) + 1
    sample = known.join(picked, "key", "left_semi")
    return (sample.select("lang", "key", F.explode(F.slice(words, start.cast("int"), words_per_doc)).alias("word"))
            .where("word != ''").select("lang", "key", F.substring("word", 1, word_chars).alias("word")).toPandas()
            .sort_values(["lang", "key", "word"], ignore_index=True))


class _WordRows(dict):
    """Row numbers of words in a growing table; new words wait in ``pending``."""

    def __init__(self):
        super().__init__()
        self.pending: list[str] = []
        self.held = 0

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        self.pending.append(word)
        self.held += getsizeof(word) + WordCache.ENTRY
        return row


def identify(text: Column, model: LanguageModel, most_bytes: int = 64 << 20) -> Column:
    """A struct of the likeliest language and its probability for each whole text.

    NULL texts and texts without a letter give ``und`` with score 0, as does every text if no
    language was learned. ``most_bytes`` bounds the words that a worker remembers.
    """
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        forget_words()
        rows, totals = _WordRows(), np.zeros((0, len(model.languages) + 1), np.float32)
        for texts in batches:
            if rows.held > most_bytes:
                rows, totals = _WordRows(), totals[:0]
            found, scores = [], []
            for at in range(0, len(texts), 250):
                part = [text.lower().split() if text and model.languages and LETTER(text) else None for text in texts[at:at + 250].to_pylist()]
                numbers = [None if words is None else np.fromiter(map(rows.__getitem__, words), np.int64, len(words)) for words in part]
                if rows.pending:
                    totals = np.concatenate([totals, model.word_totals(rows.pending)])
                    rows.pending = []
                for own in numbers:
                    if own is None:
                        found.append(UNDETERMINED)
                        scores.append(0.0)
                        continue
                    summed = totals[own].sum(0, dtype=np.float64)
                    best = int(summed[:-1].argmax())
                    found.append(model.languages[best])
                    scores.append(min(1.0, float(summed[best] / summed[-1])))
            yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return F.arrow_udf(label, "lang_pred string, score double")(text)
