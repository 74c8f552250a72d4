"""Token counts without token ids.

The count runs a dynamic program over the vocabulary pieces that an Aho-Corasick
automaton finds in a text. Each position carries only the score of its best path,
that path's last piece and its number of tokens; nothing is traced back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.llm.pieces import WORD, PieceModel, WordCache, kept_cache, load_model


def count_pieces(model: PieceModel, text: str) -> int:
    """Number of tokens of one text, without the prefix that the tokenizer adds."""
    escaped = model.escaped(text)
    short = model.short_paths(escaped)
    if short:
        return short[1][-1]
    counts, known = {0: 0}, model.ids
    unknown_before = -1
    for position, start, piece in model.paths(escaped):
        if piece in known:
            counts[position] = counts[start] + 1
        elif model.byte_fallback:
            counts[position] = counts[start] + len(piece.encode())
        else:
            counts[position] = counts[start] + (start != unknown_before)
            unknown_before = position
        counts.pop(position - model.longest - 1, None)
    return counts[len(escaped)]


def token_count(text: Column, model_file: str) -> Column:
    """Tokens of each whole text under a SentencePiece model, as a long column.

    NULL and empty texts have 0 tokens. The file must be readable on every worker.
    Words are counted once per worker process and then looked up, where the
    vocabulary has no piece that reaches over the border of a word.
    """
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model(model_file)
        prefix = " " if model.dummy_prefix else ""
        per_word = _word_counts(model_file)
        words = re.compile(WORD).findall
        for texts in batches:
            yield pa.array([
                0 if not text else
                sum(map(per_word.__getitem__, words(prefix + text))) if model.by_word else
                count_pieces(model, prefix + text)
                for text in texts.to_pylist()], pa.int64())

    return F.arrow_udf(count, "long")(text)


def _word_counts(model_file: str) -> WordCache:
    model = load_model(model_file)
    return kept_cache(f"counts {model_file}", lambda: WordCache(lambda word: count_pieces(model, word), 160 << 20))
