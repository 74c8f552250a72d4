"""Conversation repair against a search over all edits, on made-up turns."""

import hashlib
import heapq
import random
import re

import pytest

from paddock.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, place long, fault int"


def cheapest(turns):
    """The cheapest edits and, among them, the least letters: all edits in order of cost."""
    queue, begun, whole = [(0, "", 0, "")], re.compile(r"s?(ua)*u?\Z"), re.compile(r"(s?(ua)+)?\Z")
    while True:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(turns) and whole.match(roles):
            return cost, audit
        steps = [(5, "I", at, new) for new in "ua"]
        if at < len(turns):
            role, fault = turns[at]
            steps.append((2, "D", at + 1, ""))
            if fault in (repair.FINE, repair.TRUNCATED):
                extra = 5 * (fault == repair.TRUNCATED)
                steps += [(1 + extra, "R", at + 1, new) for new in "ua"] + [(extra, "K", at + 1, role or "?")]
        for more, letter, after, new in steps:
            if begun.match(roles + new) and len(roles) < len(turns) + 4:
                heapq.heappush(queue, (cost + more, audit + letter, after, roles + new))


@pytest.mark.parametrize("seed", range(40))
def test_audits_equal_a_full_search(seed):
    rng = random.Random(seed)
    batch = [[(rng.choice("sua" * 3 + "x"), rng.choice([0, 0, 0, 0, 1, 2, 3])) for _ in range(rng.randint(1, 6))] for _ in range(8)]
    turns = [[{"place": i, "role": role, "fault": fault} for i, (role, fault) in enumerate(own)] for own in batch]
    found = [(audit["cost"], audit["audit"]) for audit in repair._audit_batch(turns)]
    assert found == [cheapest([(role.replace("x", ""), fault) for role, fault in own]) for own in batch]


def test_repaired_transcripts(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One."), (2, 1, "user", "Two."),
        (3, None, None, None), (3, 5, "user", ""),
        (4, 0, "user", "Why?"), (4, 1, "assistant", "Because of"),
        (5, 0, "assistant", "Good day."), (5, 1, "user", "Good day!"), (5, 2, "assistant", "Yes. \n"), (5, 3, "tool", "42."), (5, 4, "assistant", "So."),
    ]
    turns = spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA)
    placed = repair.placed_turns(turns)
    audits = repair.audited(placed)
    found = {row.conversation: row for row in audits.collect()}
    assert {k: (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in found.items()} == {
        1: (0, 1, 0, 1, 2, "KKKD"), 2: (0, 0, 0, 1, 1, "KR"), 3: (2, 0, 0, 1, 4, "DD"), 4: (0, 0, 1, 0, 4, "DD"), 5: (0, 0, 0, 2, 3, "DKKRK")}
    repaired = repair.repaired_turns(placed, audits)
    lines = {}
    for row in sorted(repaired.collect(), key=lambda r: (r.conversation, r.step)):
        lines.setdefault(row.conversation, []).append(f"{row.role}:{row.text}")
    assert lines == {1: ["system:Be kind.", "user:Hello?", "assistant:Hello."], 2: ["user:One.", "assistant:Two."],
                     5: ["user:Good day!", "assistant:Yes. \n", "user:42.", "assistant:So."]}
    digests = {row.conversation: row.sha256 for row in repair.transcript_digests(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(own).encode()).hexdigest() for k, own in lines.items()}


def test_one_long_conversation_and_none(spark):
    turns = [{"place": i, "role": "ua"[i % 2], "fault": repair.FINE} for i in range(50_001)]
    (audit,) = repair._audit_batch([turns])
    assert audit["audit"] == "K" * 50_000 + "D" and audit["cost"] == 2
    placed = repair.placed_turns(spark.createDataFrame([], SCHEMA))
    assert repair.transcript_digests(repair.repaired_turns(placed, repair.audited(placed))).count() == 0
