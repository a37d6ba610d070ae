"""Conversation repair against a search over all repairs. All turns are made up for the
test."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from ledgerloom.llm import conversation_repair
from ledgerloom.llm.conversation_repair import align_block, choose_edits, conversation_digests, repair_conversations


def cheapest(turns):
    """Cost and edits by a uniform-cost search over (turns read, last role)."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, i, last = heapq.heappop(queue)
        if i == len(turns) // 2 and last in ("", "a"):
            return cost, audit
        if (i, last) in done:
            continue
        done.add((i, last))
        for role in follows[last].replace("s", ""):
            heapq.heappush(queue, (cost + 2, audit + "I", i, role))
        if i < len(turns) // 2:
            initial, fault = turns[2 * i : 2 * i + 2]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, last))
            if fault not in "bd":
                for role in follows[last]:
                    if role == initial:
                        heapq.heappush(queue, (cost + (fault == "t"), audit + "K", i + 1, role))
                    elif role != "s":
                        heapq.heappush(queue, (cost + 2 + (fault == "t"), audit + "R", i + 1, role))


@pytest.mark.parametrize("size", [1, 3, 64])
def test_edits_equal_a_search_over_all_repairs(size):
    rng = random.Random(size)
    for _ in range(1500):
        weights = [rng.random() ** 3 for _ in range(4)]
        turns = "".join(
            rng.choices("sua?", [0.2 + weights[0], 1, 1, 0.3])[0] + rng.choices("-tbd", [1, *weights[1:]])[0]
            for _ in range(rng.randrange(1, 12))
        )
        blocks = [align_block(turns[at : at + 2 * size]) for at in range(0, len(turns), 2 * size)]
        assert choose_edits(blocks) == cheapest(turns), turns


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
    (2, None, "user", "One."), (2, 5, "user", "Two"), (2, 5, "user", "Two"), (2, 9, "tool", "Three."),
    (3, 1, None, None), (3, 1, "user", " \t\n"), (None, 4, "assistant", "Nobody asked."),
]


def test_reports_and_repaired_turns(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", 2)
    turns = spark.createDataFrame([(*row, 1) for row in ROWS], "conv_id long, turn long, role string, text string, cost int")
    report, repaired = repair_conversations(turns)
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 0, 1, 1, 3, 8, "KDDR"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        None: (0, 0, 0, 0, 0, 2, "IK"),
    }
    lines = {}
    for row in sorted(repaired.collect(), key=lambda r: r.turn):
        lines.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    assert lines[1] == ["system:Be kind.", "user:Hi.", "assistant:Hello!"]
    assert lines[None] == ["user:", "assistant:Nobody asked."]
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    assert digests == {c: hashlib.sha256("\n".join(of).encode()).hexdigest() for c, of in lines.items()}
    report, repaired = repair_conversations(turns.limit(0))
    assert report.count() == repaired.count() == conversation_digests(repaired).count() == 0
