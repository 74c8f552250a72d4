"""The vocabulary of a SentencePiece model as a lattice over a text.

An Aho-Corasick automaton enumerates every piece that ends at a position; the
callers (``token_counts``, ``piece_codec``) run their dynamic programs over
those matches. Which piece wins at a position follows the tokenizer's own rules:

* unigram models: the best sum of piece scores, added in single precision; among
  equal sums the longest last piece, since the tokenizer keeps what it saw first;
* merge models (BPE): a piece may follow another only where the merges, applied
  by rank and from the left, would leave the two apart. Exactly one path through
  the text has this property at every step, and it is the tokenizer's result.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache
from sys import getsizeof

import ahocorasick
import numpy as np
import pyarrow as pa
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
#: How far below the lowest piece score the tokenizer puts an unknown character.
UNKNOWN_PENALTY = 10.0

#: A word with the spaces before it, a line break, or spaces at the end.
WORD = r" *[^ \n]+|\n| +"


class PieceModel:
    """Pieces, scores and rules read from a SentencePiece model file."""

    def __init__(self, path: str):
        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that leave the text as it is are supported; normalise the text first")
        self.kind = proto.trainer_spec.model_type
        if self.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and merge (BPE) models have a piece lattice")
        self.byte_fallback = proto.trainer_spec.byte_fallback
        self.dummy_prefix = proto.normalizer_spec.add_dummy_prefix
        self.names = [p.piece for p in proto.pieces]
        self.types = [p.type for p in proto.pieces]
        self.unknown = self.types.index(UNKNOWN)
        self.byte_ids = [self.names.index(f"<0x{b:02X}>") for b in range(256)] if self.byte_fallback else []
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (NORMAL, USER_DEFINED)}
        self.scores = {p.piece: np.float32(p.score) for p in proto.pieces if p.type in (NORMAL, USER_DEFINED)}
        if any(t == USER_DEFINED for t in self.types):
            raise ValueError("models with user-defined symbols are not supported")
        self.unknown_score = np.float32(min(self.scores.values()) - np.float32(UNKNOWN_PENALTY))
        self.longest = max(map(len, self.ids))
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, (len(piece), piece))
        self.automaton.make_automaton()
        self.stay_apart = lru_cache(maxsize=1 << 19)(self._stay_apart)
        #: Words can be encoded one by one if no piece reaches over their borders.
        self.by_word = self.byte_fallback and not any("\n" in p or SPACE in p.lstrip(SPACE) for p in self.ids)

    def escaped(self, text: str) -> str:
        """The text as the tokenizer sees it."""
        return text.replace(" ", SPACE)

    def paths(self, text: str) -> Iterator[tuple[int, int, str]]:
        """For each position of the escaped text that a path reaches, in order: the
        position, and the start and text of the last piece on the path that is kept.
        Only as many earlier positions are held as the longest piece has characters."""
        if self.kind == UNIGRAM or not self.ids.keys() >= set(text):
            yield from self._scored_paths(text)
            return
        last, apart, longest = {0: ""}, self.stay_apart, self.longest
        for end, (length, piece) in self.automaton.iter(text):
            position = end + 1
            start = position - length
            if position not in last and start in last and apart(last[start], piece):
                last[position] = piece
                last.pop(position - longest - 1, None)
                yield position, start, piece

    def short_paths(self, text: str) -> tuple[list[str | None], list[int]] | None:
        """The same for a short text at once: the last piece and the number of pieces
        per position. None if the text needs the general search."""
        size = len(text)
        if self.kind == UNIGRAM or size > 8 * self.longest:
            return None
        last, counts, apart = [None] * (size + 1), [0] * (size + 1), self.stay_apart
        last[0] = ""
        for end, (length, piece) in self.automaton.iter(text):
            end += 1
            if last[end] is None:
                before = last[end - length]
                if before is not None and apart(before, piece):
                    last[end] = piece
                    counts[end] = counts[end - length] + 1
        return None if None in last else (last, counts)

    def _scored_paths(self, text: str) -> Iterator[tuple[int, int, str]]:
        """The same for any text and kind of model."""
        nodes = {0: ("", np.float32(0))}
        for position, found in self._matches(text):
            kept = None
            for piece in found:
                before = nodes.get(position - len(piece))
                if before is None:
                    continue
                if self.kind == BPE:
                    if self.stay_apart(before[0], piece):
                        kept = (piece, before[1])
                        break
                else:
                    score = np.float32(before[1] + self.scores.get(piece, self.unknown_score))
                    if kept is None or score > kept[1]:
                        kept = (piece, score)
            if kept is not None:
                nodes[position] = kept
                nodes.pop(position - self.longest - 1, None)
                yield position, position - len(kept[0]), kept[0]

    def _matches(self, text: str) -> Iterator[tuple[int, list[str]]]:
        """Per position from 1 on, the pieces that end there, longest first. A
        character that is no piece stands alone as unknown."""
        ends = self.automaton.iter(text)
        end, (_, piece) = next(ends, (len(text), (0, "")))
        for at, char in enumerate(text):
            found = []
            while end == at:
                found.append(piece)
                end, (_, piece) = next(ends, (len(text), (0, "")))
            yield at + 1, found if char in self.ids else [*found, char]

    def _stay_apart(self, left: str, right: str) -> bool:
        """True if merging the joined text by rank gives exactly these two pieces."""
        parts = list(left + right)
        while len(parts) > 1:
            ranked = [(-self.scores[pair], i) for i, pair in enumerate(map("".join, zip(parts, parts[1:]))) if pair in self.scores]
            if not ranked:
                break
            i = min(ranked)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts == ([left, right] if left else [right])

    def ids_of(self, piece: str) -> list[int]:
        """The id of a piece, or what stands for an unknown character."""
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.byte_ids[b] for b in piece.encode()] if self.byte_fallback else [self.unknown]


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    """One model per process and file."""
    return PieceModel(path)


class WordCache(dict):
    """Results per word, computed when first asked for.

    It holds a bounded number of bytes in two generations: when the younger one is full it
    becomes the older, and words asked for again come back from there. Frequent words thus
    stay, and memory doesn't follow the corpus."""

    #: What a dictionary takes for an entry besides its word and value.
    ENTRY = 100

    def __init__(self, compute, most_bytes: int = 80 << 20):
        super().__init__()
        self.compute, self.most_bytes = compute, most_bytes
        self.held, self.older = 0, {}

    def __missing__(self, word: str):
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        size = getsizeof(word) + getsizeof(value) + self.ENTRY
        if self.held + size > self.most_bytes // 2:
            self.older = dict(self)
            super().clear()
            self.held = 0
        self.held += size
        self[word] = value
        return value

    def clear(self) -> None:
        super().clear()
        self.held, self.older = 0, {}


_KEPT: dict[str, WordCache] = {}


def kept_cache(name: str, build: Callable[[], WordCache]) -> WordCache:
    """The process's cache of that name, kept from task to task. There is one at a time:
    a worker that turns to another operator lets go of the words of the last one."""
    if name not in _KEPT:
        forget_words()
        _KEPT[name] = build()
    return _KEPT[name]


def forget_words() -> None:
    """Let go of the words that the process keeps, for operators that need none, and
    return the memory to the system: workers live on from one operator to the next."""
    for cache in _KEPT.values():
        cache.clear()
    _KEPT.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def in_slices(texts: pa.Array, size: int = 500) -> Iterator[str | None]:
    """The texts of an Arrow batch one by one, with few of them copied at a time."""
    for at in range(0, len(texts), size):
        yield from texts[at:at + size].to_pylist()
