"""Packing tokenized documents into fixed-length training sequences.

``token_pieces`` turns each text into pieces of at most ``capacity`` tokens.
``pack`` places the pieces in sequences: best fit first, then a local search over
the underfull ones. The search takes the emptiest sequence and exchanges its
pieces for smaller ones elsewhere (one for one, two for one, one for two), or moves
them, whenever that fills the fuller sequence further. Each such step raises the
sum of squared fills, so the search ends, and the emptiest sequences run dry.

Pieces are dealt by hash into groups of a bounded expected size, each packed by one
task. Pieces of sequences that stay underfull then meet in one more pass, so the
split into groups costs next to nothing. Piece lengths don't depend on the group, so
a source, a document or a size that holds most rows makes no group larger.
"""

from __future__ import annotations

import re
import string
import struct
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm.pieces import WordCache, in_slices, kept_cache

CAPACITY = 2048
PIECE_TYPE = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"

#: Signs that form a token run of their own after letters; an apostrophe may begin an ending such as 's.
SIGNS = string.punctuation.replace("'", "")
#: Where such a run ends a word. It looks for a sign first and then for the letter before it, which is faster.
LAST_SIGNS = re.compile(rf"[{re.escape(SIGNS)}](?<=[^\W\d_].)[{re.escape(SIGNS)}]*(?![^ ])")
#: The printable sign that byte-level vocabularies write for each byte.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SIGNS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class _WordIds(WordCache):
    """Packed ids per word.

    Most new words are known letters with other punctuation or capitals, so a word is put
    together from its lower-case letters and its last signs. Letters alone go straight to
    the vocabulary. Both hold only for tokenizers that treat words in this way, which is
    tried out on a few words first; otherwise every word is tokenized as it stands."""

    PROBES = ("The,", "word", "word.", "Straße.,", "été", "É", "naïve", "ABC", "don't", "x.", "日本", "ﬁ", "e\u0301",
              "Word***", "word,$$$", "à", "xíx", f"word{SIGNS}", *(f"word{sign}" for sign in SIGNS))

    def __init__(self, tokenizer_file: str):
        super().__init__(self._parts)
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.letter_tokens = self.tokenizer.model.tokenize
        self.marks = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        if any(self._parts(word) != self._whole(word) for word in self.PROBES):
            self.compute = self._whole
        self.clear()

    def ids(self, text: str) -> bytes:
        """The packed ids of a text. Capitals and last signs are taken off in the whole text at
        once, which leaves far fewer different words to look up. Texts that spell out one of the
        tokenizer's own marks stay as they are."""
        text = text.replace("\n", " ")
        if self.compute != self._whole and (text.isascii() or _lowers_by_letter(text)):
            small = text.lower()
            if not any(mark in small for mark in self.marks):
                text = LAST_SIGNS.sub(r" \g<0>", small)
        return b"".join(map(self.__getitem__, text.split(" ")))

    def _whole(self, word: str) -> bytes:
        return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def _parts(self, word: str) -> bytes:
        letters = word.rstrip(SIGNS)
        if not letters.isalpha():
            return self._whole(word)
        plain = letters.isascii()
        if not plain and not _lowers_by_letter(letters):
            return self._whole(word)
        small = letters.lower()
        if small != word:
            return self[small] + (self[word[len(letters):]] if len(letters) < len(word) else b"")
        known = word if plain else word.encode().decode("latin-1").translate(BYTE_SIGNS)
        return _packed([token.id for token in self.letter_tokens(known)])


def _lowers_by_letter(text: str) -> bool:
    """Whether the lower-case text is what a tokenizer makes of it, which composes letters
    first and then turns them small one by one."""
    return not ("Σ" in text or "İ" in text) and unicodedata.is_normalized("NFC", text) and unicodedata.is_normalized("NFC", text.lower())


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def token_pieces(text: Column, tokenizer_file: str, end_id: int = 0, capacity: int = CAPACITY) -> Column:
    """The pieces of each document: its ids followed by ``end_id``, cut every
    ``capacity`` tokens, with the CRC-32 of each piece's little-endian 32-bit ids.

    A NULL or empty text is ``end_id`` alone. The tokenizer must not build tokens
    across a space or line break, so that words can be looked up one by one.
    """
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        per_word = kept_cache(f"packing {tokenizer_file}", lambda: _WordIds(tokenizer_file))
        for texts in batches:
            offsets, pieces, starts, lengths, sums = [0], [], [], [], []
            for text in in_slices(texts):
                ids = per_word.ids(text or "") + end
                for number, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    pieces.append(number)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
                offsets.append(len(pieces))
            rows = pa.StructArray.from_arrays(
                [pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                ["piece", "start", "length", "ids_crc32"])
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)

    return F.arrow_udf(cut, PIECE_TYPE)(text)


def pack_documents(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents cut and packed: key, piece, start, length, ids_crc32, sequence_id, offset."""
    pieces = docs.select(key, F.explode(token_pieces(F.col(text), tokenizer_file)).alias("p")).select(key, "p.*")
    return pack(pieces.checkpoint())


def pack(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY, group_rows: int = 30_000) -> DataFrame:
    """Place every row in a sequence: adds ``sequence_id`` and ``offset``.

    Rows need a ``length`` from 1 to ``capacity``; equal rows are placed one by one,
    and an empty table stays empty. Columns named ``sequence_id`` or ``offset`` are
    replaced. ``pieces`` is read twice, so cut its lineage if it is costly.
    Sequence ids are unique but not consecutive.
    """
    pieces = pieces.drop("sequence_id", "offset")
    full = pieces.where(F.col(length) >= capacity).select(
        "*", (-F.monotonically_increasing_id() - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    parts = pieces.where(F.col(length) < capacity)
    first = _pack_groups(parts, parts.count(), length, capacity, group_rows, 0).checkpoint()
    settled = first.where("settled")
    rest = first.where("NOT settled").drop("sequence_id", "offset", "settled")
    second = _pack_groups(rest, rest.count(), length, capacity, group_rows, 1)
    return full.unionByName(settled.drop("settled")).unionByName(second.drop("settled"))


def _pack_groups(parts: DataFrame, rows: int, length: str, capacity: int, group_rows: int, level: int) -> DataFrame:
    """Pack groups of about ``group_rows`` rows on their own. ``settled`` marks rows in
    sequences that are at least 99 percent full."""
    groups = max(1, -(-rows // group_rows))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts.schema)

    def place(group: pd.DataFrame) -> pd.DataFrame:
        number = int(group["_group"].iloc[0])
        group = group.drop(columns="_group").reset_index(drop=True)
        lengths = group[length].to_numpy()
        bins = pack_lengths(lengths.tolist(), capacity)
        sequence, offset = np.zeros(len(group), np.int64), np.zeros(len(group), np.int64)
        fill = np.zeros(len(group), np.int64)
        for i, members in enumerate(bins):
            sizes = lengths[members]
            sequence[members] = ((2 * number + level) << 32) + i
            offset[members] = np.cumsum(sizes) - sizes
            fill[members] = sizes.sum()
        return group.assign(sequence_id=sequence, offset=offset, settled=fill * 100 >= capacity * 99)

    dealt = parts.withColumn("_group", F.pmod(F.xxhash64(*parts.columns), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(place, f"{schema}, sequence_id long, offset long, settled boolean")


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of the given lengths, grouped into bins of at most ``capacity``."""
    bins = best_fit(lengths, capacity)
    return empty_bins(bins, lengths, capacity) if len(bins) * capacity - sum(lengths) >= capacity else bins


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Longest first, each into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has exactly r tokens of room
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        size = lengths[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[target].append(item)
        else:
            room, target = capacity, len(bins)
            bins.append([item])
        by_room[room - size].append(target)
        rooms |= 1 << room - size
    return bins


def empty_bins(bins: list[list[int]], lengths: list[int], capacity: int, patience: int = 20) -> list[list[int]]:
    """Exchange and move items out of the emptiest bins until their number has reached
    its lower bound, or ``patience`` bins in a row could not be drained any further."""
    fill = {i: sum(lengths[x] for x in members) for i, members in enumerate(bins)}
    least = -(-sum(fill.values()) // capacity)
    stuck: set[int] = set()
    while len(fill) > least and len(stuck) < patience:
        donor = min((i for i in fill if i not in stuck), key=fill.__getitem__, default=None)
        if donor is None:
            break
        improved = False
        offers = _offers(bins[donor], lengths)
        for target in [i for i in fill if i != donor and fill[donor] <= fill[i] < capacity]:
            while fill[donor] <= fill[target] and (step := _best_step(offers, bins[target], lengths, capacity - fill[target])):
                given, taken, gain = step
                bins[donor] = [x for x in bins[donor] if x not in given] + list(taken)
                bins[target] = [x for x in bins[target] if x not in taken] + list(given)
                fill[donor] -= gain
                fill[target] += gain
                offers = _offers(bins[donor], lengths)
                improved = True
            if not fill[donor]:
                break
        if not fill[donor]:
            del fill[donor]
            stuck.clear()
        elif not improved:
            stuck.add(donor)
    return [bins[i] for i in fill]


def _offers(donor: list[int], lengths: list[int]) -> tuple[int, dict[int, tuple]]:
    """What a bin can give: sizes of single items and pairs, as bits and by size."""
    by_size = {lengths[x] + lengths[y]: (x, y) for i, x in enumerate(donor) for y in donor[i + 1:]}
    by_size |= {lengths[x]: (x,) for x in donor}
    return sum(1 << size for size in by_size), by_size


def _best_step(offers: tuple[int, dict[int, tuple]], target: list[int], lengths: list[int], room: int) -> tuple[tuple, tuple, int] | None:
    """The items to give and take back that fill the target's room best: a move, or an
    exchange of one for one, two for one or one for two."""
    sizes, by_size = offers
    window, best, step = (1 << room) - 1, 0, None
    wanted = [(0, ())] + [(lengths[x], (x,)) for x in target]
    wanted += [(lengths[x] + lengths[y], (x, y)) for i, x in enumerate(target) for y in target[i + 1:]] if len(target) < 12 else []
    for size, items in wanted:
        gain = (sizes >> size + 1 & window).bit_length()
        if gain > best and len(items) + len(by_size[size + gain]) < 4:
            best, step = gain, (by_size[size + gain], items, gain)
    return step
