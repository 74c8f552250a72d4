"""Repairing damaged conversations with the cheapest edits.

A turn is blank, a duplicate of an earlier turn, truncated, or fine. Each turn is kept (K),
given the other speaker's role (R) or deleted (D), and missing turns are inserted with an
empty text (I), so that the conversation reads: perhaps a system turn, then user and
assistant in turn. The edits' letters in order are the audit. Of all cheapest audits the
least one counts.

``audit_turns`` finds it in two steps. A dynamic program from the last turn back gives the
least cost from every turn and speaker on; the edits that keep to it are the optimal arcs.
These are then ranked by the first letter of the audits they begin, then by the first 2, 4,
8 ... letters: the rank of a longer audit follows from the ranks of its halves, and each arc
points as far ahead as its rank reaches. The least-ranked arc at the start and the doubled
pointers give the whole audit. All conversations of a batch are ranked together.

Turns are numbered in a range-partitioned sort, so a very long conversation is spread over
tasks. What one task holds of it is about a hundred bytes a turn, none of its text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
#: What stands before a turn: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn, by the state before it and the first letter of its role.
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: The state after the turn that is missing next.
MISSING = (USER, USER, ASSISTANT, USER)
INITIALS = "sua"
NEVER = 10 ** 9
WHITE = r"\x20\x09-\x0D"
RESULT = "struct<illegal:long,cost:long,audit:string,lines:array<struct<place:long,role:string>>>"


def placed_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns in order: conversation, turn, role, text, place and fault. A turn's first
    fault counts. NULL turns come first, turns of one number go by role and text; a NULL role
    or text counts as one space. Written to the checkpoint folder, since places must stay."""
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"))
    order = ["conversation", "turn", "role", F.xxhash64("text")]
    placed = (rows.repartitionByRange(*order).sortWithinPartitions("conversation", "turn", "role", F.xxhash64("text"), "text")
              .withColumn("place", F.monotonically_increasing_id()).checkpoint())
    words = placed.select("conversation", "place", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256).alias("content"))
    first = words.groupBy("conversation", "content").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    blank = ~F.col("text").rlike(f"[^{WHITE}]")
    fault = (F.when(blank, BLANK).when(F.col("is_first").isNull(), DUPLICATE)
             .when(~F.col("text").rlike(f"[.!?][{WHITE}]*\\z"), TRUNCATED).otherwise(FINE))
    return placed.join(first, "place", "left").select("conversation", "turn", "role", "text", "place", fault.alias("fault"))


@lru_cache(maxsize=1 << 16)
def _edits(initial: str, fault: int, ahead: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[int, str, int], ...]]:
    """For a turn and the costs from the next turn on: the costs from here on, and the
    optimal edits as (state, letter, state after it); 4 is added to states of the next turn."""
    edits = []
    for state in range(4):
        edits.append((state, "D", state, DELETE))
        if fault in (FINE, TRUNCATED):
            extra = CUT_OFF if fault == TRUNCATED else 0
            edits.append((state, "R", MISSING[state], REROLE + extra))
            if (state, initial) in FOLLOWS:
                edits.append((state, "K", FOLLOWS[state, initial], KEEP + extra))
    return _with_inserts([(a, letter, b + 4, cost + ahead[b]) for a, letter, b, cost in edits])


def _with_inserts(edits: list[tuple[int, str, int, int]]) -> tuple[tuple[int, ...], tuple[tuple[int, str, int], ...]]:
    """Costs and optimal edits per state, where turns may also be inserted first."""
    costs = [min((cost for a, *_, cost in edits if a == state), default=NEVER) for state in range(4)]
    for _ in range(3):
        costs = [min(cost, INSERT + costs[MISSING[state]]) for state, cost in enumerate(costs)]
    inserted = [(state, "I", MISSING[state], INSERT + costs[MISSING[state]]) for state in range(4)]
    return tuple(costs), tuple((a, letter, b) for a, letter, b, cost in edits + inserted if cost == costs[a] and letter)


#: Behind the last turn: done if nothing or an assistant turn stands before.
_END = _with_inserts([(START, "", START, 0), (ASSISTANT, "", ASSISTANT, 0)])


def optimal_arcs(kinds: list[tuple[str, int]]) -> tuple[int, list[tuple[int, str, int]]]:
    """The least cost of a conversation, given as (role's first letter, fault) per turn, and
    its optimal arcs: from, letter, to. Node 4 * i + s is turn i with state s before it."""
    (ahead, edits), offset = _END, 4 * len(kinds)
    arcs, paid = [(offset + a, letter, offset + b) for a, letter, b in edits], 0
    for initial, fault in reversed(kinds):
        offset -= 4
        costs, edits = _edits(initial, fault, ahead)
        arcs += [(offset + a, letter, offset + b) for a, letter, b in edits]
        least = min(costs)
        paid, ahead = paid + least, tuple(cost - least for cost in costs)
    return paid + ahead[START], arcs


def least_paths(source: np.ndarray, letter: np.ndarray, target: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The arcs of the path with the least letters from each start, one path after the
    other, and the number of the path that each belongs to."""
    end = len(source)
    order = np.lexsort((letter, source))
    sorted_source = np.r_[source[order], -1]

    def leaving(nodes: np.ndarray) -> np.ndarray:
        """The first arc, in the present order, that leaves each node; ``end`` if none does."""
        at = np.searchsorted(sorted_source[:-1], nodes)
        return np.where(sorted_source[at] == nodes, np.r_[order, end][at], end)

    rank, pointer, pointers = np.r_[letter, 0].astype(np.int64), np.r_[leaving(target), end], []
    while (pointer != end).any():
        pointers.append(pointer)
        rank = np.unique(rank * (int(rank.max()) + 1) + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]
    order = np.lexsort((rank[:-1], source))
    path, owner = leaving(starts), np.arange(len(starts))
    for pointer in [np.full(end + 1, end), *pointers]:
        path, owner = np.r_[path, pointer[path]], np.r_[owner, owner]
        path, owner = path[path != end], owner[path != end]
    order = np.argsort(owner, kind="stable")
    return path[order], owner[order]


def _audit_batch(conversations: list[list[dict] | None]) -> Iterator[dict]:
    """Audits of several conversations, each a list of turns (place, role, fault) in order."""
    costs, arcs, starts, before = [], [], [], 0
    kinds = [[(turn["role"][:1] if turn["role"][:1] in INITIALS else "", turn["fault"]) for turn in turns or []] for turns in conversations]
    for own in kinds:
        cost, found = optimal_arcs(own)
        costs.append(cost)
        starts.append(before)
        arcs += [(before + a, ord(letter), before + b) for a, letter, b in found]
        before += 4 * len(own) + 4
    source, letter, target = np.array(arcs, np.int64).reshape(-1, 3).T
    path, owner = least_paths(source, letter, target, np.array(starts, np.int64))
    bounds = np.searchsorted(owner, np.arange(len(kinds) + 1))
    for i, (turns, own) in enumerate(zip(conversations, kinds)):
        steps = path[bounds[i]:bounds[i + 1]]
        letters, lines = letter[steps].astype(np.uint8).tobytes().decode(), []
        for edit, node in zip(letters, (source[steps] - starts[i]).tolist()):
            if edit != "D":
                other = None if edit == "K" else "assistant" if node % 4 == USER else "user"
                lines.append({"place": None if edit == "I" else turns[node // 4]["place"], "role": other})
        legal = {("s", "u"), ("u", "a"), ("a", "u")}
        illegal = sum((a[0], b[0]) not in legal for a, b in zip(own, own[1:]))
        yield {"illegal": illegal, "cost": costs[i], "audit": letters, "lines": lines}


def audit_turns(turns: Column) -> Column:
    """The cheapest repair of each conversation, an array of (place, role, fault) in order:
    illegal (neighbours whose roles can't follow each other), cost, audit, and the lines that
    remain: the place of the turn (NULL if inserted) and its role (NULL if kept)."""
    def audit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        line = pa.struct([("place", pa.int64()), ("role", pa.string())])
        kind = pa.struct([("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("lines", pa.list_(line))])
        for batch in batches:
            parts = [batch[at:at + 1000].to_pylist() for at in range(0, len(batch), 1000)]
            yield pa.array([row for part in parts for row in _audit_batch(part)], kind)

    return F.arrow_udf(audit, RESULT)(turns)


def audited(placed: DataFrame) -> DataFrame:
    """One row per conversation of ``placed_turns``: the number of turns with each fault, and
    the columns of ``audit_turns``."""
    faults = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    turns = F.array_sort(F.collect_list(F.struct("place", F.substring("role", 1, 1).alias("role"), "fault")))
    grouped = placed.groupBy("conversation").agg(*[F.count_if(F.col("fault") == code).alias(name) for name, code in faults.items()], turns.alias("turns"))
    return grouped.select("conversation", *faults, audit_turns(F.col("turns")).alias("a")).select("conversation", *faults, "a.*")


def repaired_turns(placed: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conversation, step (in order), role, text."""
    lines = audits.select("conversation", F.posexplode("lines").alias("step", "line"))
    inserted = lines.where("line.place IS NULL").select("conversation", "step", "line.role", F.lit("").alias("text"))
    held = lines.where("line.place IS NOT NULL").select("step", F.col("line.role").alias("new_role"), F.col("line.place").alias("place"))
    held = placed.select("conversation", "place", "role", "text").join(held, "place")
    return held.select("conversation", "step", F.coalesce("new_role", "role").alias("role"), "text").unionByName(inserted)


def transcript_digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines, joined by line breaks, as
    lowercase hex: conversation, sha256. The texts stream by in order, so a conversation of any
    length takes no more memory than one batch."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, found = None, None, []
        for batch in batches:
            for name, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is None or name != current:
                    if state is not None:
                        found.append((current, state.hexdigest()))
                    current, state = name, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield _digests(found)
            found = []
        if state is not None:
            yield _digests([(current, state.hexdigest())])

    lines = turns.select(F.col("conversation").cast("long"), F.concat("role", F.lit(":"), "text").alias("line"), "step")
    ordered = lines.repartition("conversation").sortWithinPartitions("conversation", "step").select("conversation", "line")
    return ordered.mapInArrow(digest, "conversation long, sha256 string")


def _digests(found: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string())], ["conversation", "sha256"])
