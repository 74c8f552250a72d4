"""SentencePiece encoding and decoding.

Encoding keeps a window of the lattice no longer than a few times the longest
piece. As soon as every path that can still win leads back through one boundary,
the ids up to that boundary are final: they are handed out and forgotten. Memory
for the search therefore stays the same for a text of any length.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.llm.pieces import SPACE, WORD, PieceModel, WordCache, kept_cache, load_model


def stream_ids(model: PieceModel, text: str) -> Iterator[int]:
    """Ids of one text, without the prefix that the tokenizer adds, in order and as
    early as they are certain."""
    escaped = model.escaped(text)
    short = model.short_paths(escaped)
    if short:
        last, at, final = short[0], len(escaped), []
        while at:
            final.append(model.ids[last[at]])
            at -= len(last[at])
        yield from reversed(final)
        return
    back, done, after_unknown = {}, 0, False
    for position, start, piece in model.paths(escaped):
        back[position] = start, piece
        last = position == len(escaped)
        if last or position - done >= 4 * model.longest:
            boundary = position if last else _common_boundary(back, position, model.longest)
            final, at = [], boundary
            while at > done:
                at, piece = back[at]
                final.append(piece)
            for piece in reversed(final):
                if piece in model.ids or model.byte_fallback or not after_unknown:
                    yield from model.ids_of(piece)
                after_unknown = piece not in model.ids
            back = {p: node for p, node in back.items() if p >= boundary}
            done = boundary


def _common_boundary(back: dict[int, tuple[int, str]], position: int, longest: int) -> int:
    """The last boundary on every path that a later piece can still extend."""
    alive = {p for p in range(position - longest + 1, position + 1) if p in back}
    while len(alive) > 1:
        furthest = max(alive)
        alive.remove(furthest)
        alive.add(back[furthest][0])
    return alive.pop()


def encode(text: Column, model_file: str) -> Column:
    """Token ids of each whole text, as an array of ints.

    NULL and empty texts give an empty array. The ids equal those of the
    SentencePiece library. The file must be readable on every worker.
    """
    def to_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model(model_file)
        prefix = " " if model.dummy_prefix else ""
        per_word = _word_ids(model_file)
        words = re.compile(WORD).findall
        for texts in (batch[at:at + 1000] for batch in batches for at in range(0, len(batch), 1000)):
            coded = [
                b"" if not text else
                b"".join(map(per_word.__getitem__, words(prefix + text))) if model.by_word else
                _packed(stream_ids(model, prefix + text))
                for text in texts.to_pylist()]
            yield id_lists(coded)

    return F.arrow_udf(to_ids, "array<int>")(text)


def decode(ids: Column, model_file: str) -> Column:
    """The text that an array of token ids stands for; NULL or no ids give an empty text.

    Byte tokens are joined before they are read as UTF-8; bytes that form no
    character become U+FFFD. The space that encoding puts first is taken off.
    """
    def to_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model(model_file)
        pieces = decoding_table(model)
        for arrays in (batch[at:at + 1000] for batch in batches for at in range(0, len(batch), 1000)):
            flat, ends = arrays.flatten().to_numpy(zero_copy_only=False), np.cumsum([n or 0 for n in arrays.value_lengths().to_pylist()])
            starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
            out = []
            for start, end in zip(starts.tolist(), ends.tolist()):
                text = b"".join(map(pieces.__getitem__, flat[start:end].tolist())).decode("utf-8", "replace")
                out.append(text[1:] if model.dummy_prefix and text.startswith(" ") else text)
            yield pa.array(out, pa.string())

    return F.arrow_udf(to_text, "string")(ids)


def decoding_table(model: PieceModel) -> list[bytes]:
    """The bytes that each id stands for."""
    table = [name.replace(SPACE, " ").encode() if name in model.ids else b"" for name in model.names]
    table[model.unknown] = " ⁇ ".encode()
    for value, i in enumerate(model.byte_ids):
        table[i] = bytes([value])
    return table


def id_lists(coded: list[bytes]) -> pa.Array:
    """Little-endian 32-bit ids per row as an Arrow array of lists."""
    offsets = np.concatenate(([0], np.cumsum([len(c) // 4 for c in coded]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(coded), "<i4")))


def _packed(ids: Iterable[int]) -> bytes:
    return np.fromiter(ids, "<i4").tobytes()


def _word_ids(model_file: str) -> WordCache:
    model = load_model(model_file)
    return kept_cache(f"ids {model_file}", lambda: WordCache(lambda word: _packed(stream_ids(model, word)), 208 << 20))
