"""Repairs against a search through all edits. All conversations are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from quarry.llm import conversation_repair
from quarry.llm.conversation_repair import Turn, repair, repair_conversations

INSERTS = ["", "u", "a", "ua", "au"]


def cheapest(turns):
    """The least (cost, edits, text) over all edits, with up to two inserted turns at each place."""
    choices = []
    for turn in turns:
        extra = 5 * (turn.fault == "truncated")
        kept = [("K", extra, turn.role[:1], f"{turn.role}:{turn.text}")] + [("R", 1 + extra, r[0], f"{r}:{turn.text}") for r in ("user", "assistant")]
        choices.append([("D", 2, "", None)] + ([] if turn.fault in ("blank", "duplicate") else kept))
    names, best = {"u": "user:", "a": "assistant:"}, None
    for edits in itertools.product(*choices):
        base = sum(e[1] for e in edits)
        if best and base > best[0]:
            continue
        for places in itertools.product(INSERTS, repeat=len(turns) + 1):
            cost = base + 5 * len("".join(places))
            if best and cost > best[0]:
                continue
            initials = places[0] + "".join(e[2] + p for e, p in zip(edits, places[1:]))
            if re.fullmatch("(s?(ua)+)?", initials):
                lines = [names[c] for c in places[0]]
                for e, p in zip(edits, places[1:]):
                    lines += ([e[3]] if e[3] is not None else []) + [names[c] for c in p]
                audit = "I" * len(places[0]) + "".join(e[0] + "I" * len(p) for e, p in zip(edits, places[1:]))
                best = min(best or (99, "", ""), (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()))
    return best


@pytest.mark.parametrize("block", [1, 2, 500])
def test_least_repair(monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    draw = random.Random(3)
    for n in [0, 1, 2, 3] * 12 + [4] * 3:
        turns = [Turn(draw.choice(["system", "user", "assistant", "user", "assistant", "tool"]), f"t{i}",
                      draw.choice(["", "", "", "truncated", "blank", "duplicate"])) for i in range(n)]
        best = repair(turns)
        assert (best.cost, best.edits, best.text.hexdigest()) == cheapest(turns), turns


def test_blocks_do_not_change_long_repairs(monkeypatch):
    draw = random.Random(4)
    turns = [Turn(draw.choice(["user", "assistant", "system"]), f"t{i}", draw.choice(["", "", "truncated", "blank"])) for i in range(700)]
    found = set()
    for block in (7, 100, 1000):
        monkeypatch.setattr(conversation_repair, "BLOCK", block)
        best = repair(turns)
        found.add((best.cost, best.edits, best.text.hexdigest()))
    assert len(found) == 1 and len(next(iter(found))[1]) >= 700


def test_faults_and_odd_rows(spark):
    rows = [
        (1, 1, "user", "Hello.", 0), (1, 2, "assistant", "Hi.\xa0", 0), (1, 5, "user", "Hello.", 0), (1, 5, "user", "\t ", 0),
        (2, None, None, None, 0), (2, None, "user", "Well?", 0), (None, 3, "assistant", "long " * 200_000 + "!", 0), (4, 7, "", "x.", 0),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    every = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:8] for r in repair_conversations(turns, every).collect()}
    assert found == {
        1: (2, 1, 1, 1, 1, 8, "DDDD"),
        2: (0, 1, 0, 0, 1, 4, "DD"), 3: (0, 0, 0, 0, 0, 0, ""), 4: (0, 0, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 0, 2, "D"),
    }
    assert repair_conversations(turns.limit(0)).count() == 0
