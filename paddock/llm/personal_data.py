"""Personal data in texts: patterns, completed by a skip-chain random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers that are
written in full. Many texts then repeat them in part, for instance the last digits of a
phone number. A conditional random field labels every word with a digit or an "@", and
every repeat of the name in an e-mail address, such as "ann.lee": neighbours share a
potential, and so do distant words that share their content, the name in an address or
the last digits of a number, however it is grouped. So a label found once carries over. Words inside a pattern's match keep its label. Loopy message
passing gives each remaining word its label probabilities, and those that are more
likely personal than not become additional spans.

Weights are learned by pseudo-likelihood from texts labelled with the patterns. A word
outside all matches that repeats something inside one may well be personal, so it has no
known label there and teaches nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # the last one: no personal data
NONE = LABELS - 1

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARKED = re.compile(r"[0-9@]")
WORD = re.compile(r"\S+")
NOT_IN_NUMBERS = re.compile(r"[^0-9().+-]+")
BETWEEN_GROUPS = re.compile(r"[\x20().+-]*")
#: Words are linked if they share so many letters and digits, or last digits.
LEAST_SHARED = 6
#: Added log potential of equal labels among the repeats of something that a pattern covers.
SAME_LABEL = 6.0
#: No number of any kind has more digits.
MOST_DIGITS = 19
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,base:boolean>>"


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    floor, at = 0, text.find("@")
    while at >= 0:
        before = text[floor:at]
        start = floor + len(before.rstrip(LOCAL_PART))
        found = DOMAIN.match(text, at + 1) if start < at else None
        floor = found.end() if found else at + 1
        if found:
            yield start, found.end()
        at = text.find("@", floor)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of everything written in full, by kind and place.
    Matches that fail a check are dropped, without another try inside them. The time
    is linear in the length of the text."""
    if not MARKED.search(text):
        return []
    spans = [(0, *span) for span in _emails(text)]
    spans += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split("."))]
    spans += [(2, *m.span()) for m in CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    spans += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


@dataclass
class Nodes:
    """The words of one text that may be personal data, as a graph."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    labels: np.ndarray  # of the pattern that covers a word, or NONE
    chain: np.ndarray  # pairs of words that follow each other
    skip: np.ndarray  # pairs of words that repeat each other in whole or in part


def _features(word: str) -> list[bool]:
    digits = _digits(word)
    size, parts = len(digits), word.split(".")
    return [True, "@" in word, len(parts) == 4 and all(p.isdecimal() and len(p) < 4 and int(p) < 256 for p in parts),
            16 <= size <= 19 and passes_luhn(digits), word.startswith("+"), size == len(word), "-" in word, "(" in word,
            any(c.isalpha() for c in word), "=" in word or '"' in word, size < 4, 4 <= size < 8, 8 <= size < 16, 16 <= size < 20, size >= 20]


def _name(word: str) -> str:
    """What stands before the "@" of an address or after that of an account."""
    before, _, after = word.partition("@")
    return before[len(before.rstrip(LOCAL_PART)):] or after


def _repeats(text: str, starts: list[int], ends: list[int]) -> list[tuple[int, int]]:
    """Links of each word with the last earlier one that has the same letters and digits
    or name, and with those that hold the same last digits of a number. A number may
    span several words; its digits are compared from the end, and each word is linked with
    the one that holds its digits there. The links of a word are limited by the digits
    of a number, so their count is linear in that of the words."""
    links, seen = {}, {}
    digits, owners = ["|"], [-1]  # all numbers of the text, with a bar between them
    for number, (start, end) in enumerate(zip(starts, ends)):
        word = text[start:end]
        for content in {re.sub(r"[^0-9a-z@]", "", w.lower()) for w in ((word, _name(word)) if "@" in word else (word,))}:
            if len(content) >= LEAST_SHARED:
                if content in seen:
                    links[seen[content], number] = None
                seen[content] = number
        joined = number > 0 and BETWEEN_GROUPS.fullmatch(text, ends[number - 1], start)
        for part in NOT_IN_NUMBERS.split(word):
            if not joined:
                digits.append("|")
                owners.append(-1)
            joined = False
            found = _digits(part)
            digits += found
            owners += [number] * len(found)
            last = "".join(digits[-LEAST_SHARED:])
            if not found or "|" in last or len(last) < LEAST_SHARED:
                continue
            here, there = len(digits) - 1, seen.get((last,), 0)
            seen[last,] = here
            for back in range(min(MOST_DIGITS, there)):
                if digits[here - back] != digits[there - back] or digits[here - back] == "|":
                    break
                if owners[there - back] != owners[here - back]:
                    links[owners[there - back], owners[here - back]] = None
    return list(links)


def text_nodes(text: str, spans: list[tuple[int, int, int]]) -> Nodes:
    """The graph of a text."""
    starts, ends, features, chain = [], [], [], []
    names = {name for kind, start, end in spans if kind == 0 and re.search("[a-z][._][a-z]", name := _name(text[start:end]).lower())}
    last_end = -2
    for match in WORD.finditer(text):
        if not MARKED.search(match[0]) and not (names and match[0].strip(".,;:!?\"'()").lower() in names):
            continue
        word = match[0].strip(".,;:!?\"'")
        start = match.start() + match[0].find(word)
        number = len(starts)
        if match.start() == last_end + 1:
            chain.append((number - 1, number))
        starts.append(start)
        ends.append(start + len(word))
        features.append(_features(word))
        last_end = match.end()
    skip = _repeats(text, starts, ends)
    starts, ends = np.array(starts, int), np.array(ends, int)
    labels = np.full(len(starts), NONE)
    for kind, start, end in reversed(spans):
        labels[np.searchsorted(ends, start, "right"):np.searchsorted(starts, end, "left")] = kind
    return Nodes(starts, ends, np.array(features, float).reshape(-1, len(_features(""))), labels,
                 np.array(chain, int).reshape(-1, 2), np.array(skip, int).reshape(-1, 2))


@dataclass
class Field:
    """Log potentials: features by label, and label pairs of neighbours and of repeats."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


#: Numbers in a training row: features, the votes of both kinds of links, and the label.
ROW = len(_features("")) + 2 * LABELS + 1


def labels_known(nodes: Nodes) -> np.ndarray:
    """Whether the patterns settle a word's label: they cover it, or nothing that it
    repeats, directly or through other repeats, is covered."""
    group = list(range(len(nodes.labels)))

    def first(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for one, other in nodes.skip.tolist():
        group[first(other)] = first(one)
    groups = np.array([first(i) for i in group], int)
    covered = nodes.labels != NONE
    return covered | ~np.isin(groups, groups[covered])


def _votes(pairs: np.ndarray, labels: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Per word, how often each label is known to occur at the other ends of its links."""
    votes = np.zeros((len(labels), LABELS))
    for here, there in (pairs.T, pairs.T[::-1]):
        np.add.at(votes, (here, labels[there]), known[there])
    return votes


def training_rows(nodes: Nodes) -> np.ndarray:
    """Per word with a known label: its features, its links' votes, and the label."""
    known = labels_known(nodes)
    votes = [_votes(pairs, nodes.labels, known) for pairs in (nodes.chain, nodes.skip)]
    return np.hstack([nodes.features, *votes, nodes.labels[:, None]])[known]


def learn_field(graphs: list[Nodes]) -> Field:
    """A field learned from the words of some texts."""
    rows = np.concatenate([np.zeros((0, ROW)), *map(training_rows, graphs)])
    return fit_field(rows, np.ones(len(rows)))


def fit_field(rows: np.ndarray, counts: np.ndarray, steps: int = 400) -> Field:
    """Weights under which each word's label is likely given its links' labels."""
    width = len(_features(""))
    x, y = rows[:, :-1], np.eye(LABELS)[rows[:, -1].astype(int)]
    weights, first, second = [np.zeros((x.shape[1], LABELS)) for _ in range(3)]
    for step in range(1, steps + 1):
        scores = x @ weights
        odds = np.exp(scores - scores.max(1, keepdims=True))
        gradient = x.T @ ((odds / odds.sum(1, keepdims=True) - y) * counts[:, None]) / max(1, counts.sum()) + 1e-4 * weights
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient ** 2 - second)
        weights -= 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    chain, skip = weights[width:width + LABELS], weights[width + LABELS:]
    return Field(weights[:width], (chain + chain.T) / 2, (skip + skip.T) / 2)


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis)) + top.squeeze(axis)


def label_probabilities(nodes: Nodes, field: Field, rounds: int = 30) -> np.ndarray:
    """Loopy message passing over both kinds of links; patterns' labels are fixed. Where
    all repeats of them are partial, no link had two known labels to learn from, so repeats
    of something covered share its label by ``SAME_LABEL`` too. Without learned weights,
    nothing carries over."""
    own = nodes.features @ field.unary
    fixed = nodes.labels != NONE
    own[fixed] = np.where(np.eye(LABELS, dtype=bool)[nodes.labels[fixed]], 0.0, -50.0)
    pairs = np.concatenate([nodes.chain, nodes.skip])
    source, target = np.concatenate([pairs, pairs[:, ::-1]]).T
    potentials = np.concatenate([np.repeat(p[None], len(n), 0) for p, n in ((field.chain, nodes.chain), (field.skip, nodes.skip))] * 2)
    if field.unary.any():
        carried = (fixed | ~labels_known(nodes))[nodes.skip[:, 0]]
        potentials[np.tile(np.concatenate([np.zeros(len(nodes.chain), bool), carried]), 2)] += SAME_LABEL * np.eye(LABELS)
    reverse = np.roll(np.arange(len(source)), len(pairs))
    messages = np.zeros((len(source), LABELS))
    belief = own
    for _ in range(rounds if len(pairs) else 0):
        sent = _log_sum((belief[source] - messages[reverse])[:, :, None] + potentials, 1)
        sent = 0.5 * messages + 0.5 * (sent - sent.max(1, keepdims=True))
        moved = np.abs(sent - messages).max()
        messages = sent
        belief = own.copy()
        np.add.at(belief, target, messages)
        if moved < 1e-3:
            break
    return np.exp(belief - _log_sum(belief, 1)[:, None])


def find_spans(text: str | None, field: Field) -> list[tuple[int, int, int, bool]]:
    """(kind number, start, end, by pattern) of all personal data, by kind and place.
    Additional spans never overlap those of the patterns."""
    if not text or not MARKED.search(text):
        return []
    base = pattern_spans(text)
    nodes = text_nodes(text, base)
    found = [(*span, True) for span in base]
    if (nodes.labels == NONE).any():
        likely = label_probabilities(nodes, field).argmax(1)
        for i in np.flatnonzero((nodes.labels == NONE) & (likely != NONE)):
            kind, start, end = int(likely[i]), int(nodes.starts[i]), int(nodes.ends[i])
            if found and found[-1][0] == kind and not found[-1][3] and found[-1][2] + 1 == start:
                start = found.pop()[1]
            found.append((kind, start, end, False))
    return sorted(found)


def learn_from(docs: DataFrame, text: str = "text", key: str = "doc_id", most_docs: int = 2000) -> Field:
    """A field learned from at most ``most_docs`` texts with personal data, picked by a
    hash of their key. Each whole text is read where it lies; only its distinct training
    rows, with their counts, are brought together. Without such texts all weights are 0 and nothing is added."""
    def rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("row", pa.binary()), ("count", pa.int64())]))
        for texts in batches:
            found = [np.unique(training_rows(text_nodes(t, pattern_spans(t))).astype("<i4"), axis=0, return_counts=True) for t in texts.to_pylist()]
            yield pa.array([[(row.tobytes(), count) for row, count in zip(distinct, counts.tolist())] for distinct, counts in found], kind)

    marked = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.col("text").rlike("[0-9@]"))
    picked = marked.select("key").orderBy(F.xxhash64("key"), "key").limit(most_docs).distinct()
    sample = marked.join(F.broadcast(picked), "key", "left_semi")
    words = sample.select(F.explode(F.arrow_udf(rows, "array<struct<row:binary,count:bigint>>")("text")).alias("word"))
    found = sorted((bytes(row), count) for row, count in words.groupBy("word.row").agg(F.sum("word.count")).collect())
    return fit_field(np.frombuffer(b"".join(row for row, _ in found), "<i4").reshape(-1, ROW).astype(float), np.array([count for _, count in found], float))


def personal_spans(text: Column, field: Field) -> Column:
    """All personal data of each whole text as an array of (kind, start, end, base), in
    code points with the end exclusive; empty for NULL and empty texts. ``base`` marks
    what a pattern found."""
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])
        for texts in batches:
            yield pa.array([[(KINDS[k], s, e, b) for k, s, e, b in find_spans(t, field)] for t in texts.to_pylist()], pa.list_(kind))

    return F.arrow_udf(find, SPAN_TYPE)(text)


def redacted(text: Column, field: Field) -> Column:
    """Each text with its personal data replaced by the kind in brackets; NULL stays NULL.
    Of overlapping spans, the first one decides the name."""
    def hide(text: str | None) -> str | None:
        parts, done = [], 0
        for start, end, kind in sorted((s, e, k) for k, s, e, _ in find_spans(text, field)):
            if start >= done:
                parts += [text[done:start], f"[{KINDS[kind]}]"]
            done = max(done, end)
        return text if not parts else "".join(parts) + text[done:]

    def hide_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([hide(t) for t in texts.to_pylist()], pa.string())

    return F.arrow_udf(hide_all, "string")(text)
