"""Conversation repair against a search over all edits."""

import hashlib
import random
from collections import defaultdict
from heapq import heappop, heappush

import pytest

from skymesh.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, note string"


def search(turns):
    """Cheapest cost and first edits, by a shortest-path search over turns done and last initial written."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, i, last = heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, edits
        if (i, last) in done:
            continue
        done.add((i, last))
        wanted = "a" if last == "u" else "u"
        heappush(heap, (cost + 3, edits + "I", i, wanted))
        if i < len(turns):
            initial, must_go, extra = turns[i]
            heappush(heap, (cost + 4, edits + "D", i + 1, last))
            if not must_go:
                heappush(heap, (cost + 3 + extra, edits + "R", i + 1, wanted))
                if initial == wanted or initial == "s" and last == "":
                    heappush(heap, (cost + extra, edits + "K", i + 1, initial))


@pytest.mark.parametrize("block", [1, 2, 3, 256])
def test_cheapest_repairs_and_ties(monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK", block)
    draw = random.Random(block)
    for _ in range(3000):
        turns = [repair.Turn(draw.choice("uuuaaas x"), draw.random() < 0.2, draw.choice([0, 0, 3]))
                 for _ in range(draw.randrange(9))]
        assert repair.cheapest_repair(turns) == search(turns), turns


def test_long_conversations_take_blocks():
    draw = random.Random(9)
    turns = [repair.Turn("ua"[i % 2] if draw.random() < 0.9 else draw.choice("uas"), draw.random() < 0.05, 3 * (draw.random() < 0.1))
             for i in range(2000)]
    assert repair.cheapest_repair(turns) == search(turns)


def expected(rows):
    """The whole result of one conversation's (turn, role, text), stated plainly."""
    rows = sorted(((t, r or " ", x or (" " if x is None else "")) for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    turns, faults = [], defaultdict(int)
    for i, (_, role, text) in enumerate(rows):
        marks = text.strip(" \t\n\x0b\x0c\r")
        fault = ("blank" if not marks else "duplicate" if (role, text) in [r[1:] for r in rows[:i]]
                 else "truncated" if marks[-1] not in ".!?" else "")
        faults[fault] += 1
        turns.append((role[:1], fault in ("blank", "duplicate"), 3 * (fault == "truncated")))
    numbers = {t for t, *_ in rows if t is not None}
    cost, edits = search(turns)
    result, left, last = [], list(rows), ""
    for e in edits:
        _, role, text = left.pop(0) if e != "I" else (0, "", "")
        if e in "IR":
            role = "assistant" if last == "u" else "user"
        if e != "D":
            result.append((role, text))
            last = role[0]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    joined = "\n".join(f"{r}:{x}" for r, x in result)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults["blank"], faults["duplicate"],
            faults["truncated"], sum(p not in ("su", "ua", "au") for p in pairs), cost, edits,
            hashlib.sha256(joined.encode()).hexdigest(), result)


def test_conversations(spark, monkeypatch):
    # Chat turns made up for the test, with every fault, ties, missing values and one long conversation.
    draw = random.Random(4)
    rows = [(c, draw.choice([None, 0, 1, 2, 3, 4, 7]), draw.choice(["user", "assistant", "system", None, "tool", "User"]),
             draw.choice(["Hi.", "Well", "Yes! ", "", None, " \n", "So?\t", "中文。", "Ok."]), "x")
            for c in [None, *range(60)] for _ in range(draw.randrange(1, 8))]
    rows += [(99, i, ["user", "assistant"][i % 2], f"Turn {i}." * 50, "x") for i in range(700)]
    groups = defaultdict(list)
    for key, *row, _ in rows:
        groups[key].append(row)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {r.conv_id: (*r[1:9], [tuple(t) for t in r.turns]) for r in repair.repair_conversations(frame).collect()}
    assert found == {key: expected(group) for key, group in groups.items()}
    short = repair.repair_conversations(frame, keep_turns=False)
    assert {r.conv_id: (*r[1:9], r.turns) for r in short.collect()} == {k: (*v[:8], None) for k, v in found.items()}
    assert repair.repair_conversations(frame.limit(0)).count() == 0
