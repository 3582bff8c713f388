"""Repair of chat transcripts by the fewest edits that make their turns alternate."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
ROLES = {"u": "user", "a": "assistant"}
BLANK = " \t\n\x0b\x0c\r"
#: Turns aligned at once; longer conversations are aligned block by block.
BLOCK = 256
#: Bytes of a conversation held in memory; the rest waits in a temporary file.
IN_MEMORY = 32 << 20
NEVER = float("inf")


class Turn(NamedTuple):
    initial: str
    must_go: bool
    extra: int


def suffix_costs(turns: list[Turn], last: str, inserts: int, deletes: int) -> list[dict[int, int]]:
    """Edit costs of turning the turns from ``i`` on into the last ``r`` letters of ``...uaua`` ending in ``last``.

    One table serves every target length, since all targets end alike.  A repair with
    more inserts or free deletes than given is dearer than a known one, so only the
    band of cells within them is filled.
    """
    other = "u" if last == "a" else "a"
    rows, left = [{r: INSERT * r for r in range(inserts + 1)}], 0
    for turn in reversed(turns):
        left += not turn.must_go
        below, row = rows[-1], {}
        for r in range(max(0, left - deletes), left + inserts + 1):
            cost = min(below.get(r, NEVER) + DELETE, row.get(r - 1, NEVER) + INSERT)
            if r and not turn.must_go:
                fits = turn.initial == (last if r % 2 else other)
                cost = min(cost, below.get(r - 1, NEVER) + turn.extra + (0 if fits else REROLE))
            row[r] = cost
        rows.append(row)
    return rows[::-1]


def least_edits(turns: list[Turn], rows: list[dict[int, int]], last: str, i: int, r: int) -> str:
    """The cheapest edits from cell ``(i, r)`` to the end; of equally cheap ones the first in ASCII order."""
    other, edits = "u" if last == "a" else "a", []
    while i < len(turns) or r:
        cost = rows[i][r]
        if i < len(turns) and cost == rows[i + 1].get(r, NEVER) + DELETE:
            edits.append("D")
            i += 1
        elif r and cost == rows[i].get(r - 1, NEVER) + INSERT:
            edits.append("I")
            r -= 1
        else:
            edits.append("K" if turns[i].initial == (last if r % 2 else other) else "R")
            i, r = i + 1, r - 1
    return "".join(edits)


def align_block(turns: list[Turn], states: dict[str, tuple[int, str]], exits: str) -> dict[str, tuple[int, str]]:
    """Carry the cheapest repairs over one block of turns.

    A state is the initial written last (empty at the start), its value the cost and the edits
    so far.  Repairs of the same turns at the same cost never begin one with the other, so the
    least edits so far stay the least whatever follows.
    """
    # A plain repair sets the band: keep all that may stay, insert a turn wherever an initial
    # repeats, rerole what is neither u nor a, and insert up to two turns to end on the right one.
    free = [t.initial for t in turns if not t.must_go]
    plain = 2 + sum(a not in ROLES or b not in ROLES or a == b for a, b in zip(["", *free], free))
    deletes = (INSERT * plain + TRUNCATED * sum(t.extra > 0 for t in turns)) // DELETE
    tables = {last: suffix_costs(turns, last, plain, deletes) for last in exits}
    found: dict[str, list[tuple]] = {}

    def finish(i: int, state: str, cost: int, edits: str) -> None:
        """Note the ways on for a repair that has dealt with ``i`` turns; from here letters alternate."""
        if state in ("", "s"):
            rest = len(turns) - i
            found.setdefault(state, []).append((cost + DELETE * rest, edits + "D" * rest, None, i, 0))
        for last, rows in tables.items():
            # The number of letters decides which one comes first: a after u, u otherwise.
            parity = (last == "u") != (state == "u")
            found.setdefault(last, []).extend((cost + c, edits, last, i, r) for r, c in rows[i].items()
                                              if r % 2 == parity and (r or state == last) and c < NEVER)

    for state, (cost, edits) in states.items():
        finish(0, state, cost, edits)
        if state == "":  # a system turn can only come first
            for i, turn in enumerate(turns):
                if turn.initial == "s" and not turn.must_go:
                    finish(i + 1, "s", cost + DELETE * i + turn.extra, edits + "D" * i + "K")
    best = {}
    for state, ways in found.items():
        if ways:
            least = min(way[0] for way in ways)
            best[state] = least, min(edits + (least_edits(turns, tables[last], last, i, r) if last else "")
                                     for cost, edits, last, i, r in ways if cost == least)
    return best


def cheapest_repair(turns: list[Turn]) -> tuple[int, str]:
    """Cost and edits (Keep, Rerole, Delete, Insert) that leave nothing, or ``ua`` repeated behind at most one ``s``."""
    states = {"": (0, "")}
    for start in range(0, len(turns), BLOCK):
        block = turns[start:start + BLOCK]
        states = align_block(block, states, "a" if start + BLOCK >= len(turns) else "ua")
    return min(states[state] for state in ("", "a") if state in states)


def repaired(turns: Iterable[tuple[str, str]], edits: str) -> Iterator[tuple[str, str]]:
    """The turns ``(role, text)`` after the edits."""
    turns, last = iter(turns), ""
    for edit in edits:
        wanted = "a" if last == "u" else "u"
        if edit == "I":
            yield ROLES[wanted], ""
        else:
            role, text = next(turns)
            if edit == "D":
                continue
            if edit == "K":
                wanted = role[0]
            yield ROLES[wanted] if edit == "R" else role, text
        last = wanted


def repair_one(rows: Iterable[tuple[int | None, str, str]], keep_turns: bool) -> dict:
    """Faults, cheapest repair and result of one conversation's ``(turn, role, text)`` in order."""
    turns, sizes, seen = [], [], set()
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    first = latest = None
    distinct = illegal = 0
    with SpooledTemporaryFile(IN_MEMORY) as texts:
        for number, role, text in rows:
            if number is not None and number != latest:
                first, latest, distinct = number if first is None else first, number, distinct + 1
            data = role.encode(), text.encode()
            digest = hashlib.blake2b(b"%d:%b%b" % (len(data[0]), *data), digest_size=16).digest()
            inner = text.rstrip(BLANK)
            fault = ("blank" if not inner else "duplicate" if digest in seen
                     else "truncated" if inner[-1] not in ".!?" else None)
            if fault:
                faults[fault] += 1
            seen.add(digest)
            illegal += bool(turns) and turns[-1].initial + role[:1] not in ("su", "ua", "au")
            turns.append(Turn(role[:1], fault in ("blank", "duplicate"), TRUNCATED * (fault == "truncated")))
            texts.write(data[0] + data[1])
            sizes.append((len(data[0]), len(data[1])))
        cost, edits = cheapest_repair(turns)
        texts.seek(0)
        stored = ((texts.read(a).decode(), texts.read(b).decode()) for a, b in sizes)
        digest, kept = hashlib.sha256(), [] if keep_turns else None
        for i, (role, text) in enumerate(repaired(stored, edits)):
            digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
            if keep_turns:
                kept.append({"role": role, "text": text})
    return {"gaps": 0 if first is None else latest - first + 1 - distinct, **faults, "illegal": illegal, "cost": cost,
            "audit": edits, "repaired_sha256": digest.hexdigest(), "turns": kept}


def repair_conversations(turns: DataFrame, keep_turns: bool = True) -> DataFrame:
    """One row per conversation of ``(conv_id, turn, role, text)``: its faults and its cheapest repair.

    Turns are taken in order of ``turn`` (NULLs first, then by role and text).  A
    turn is blank, or a duplicate of an earlier one, or truncated (no closing mark); blank and
    duplicate turns must go.  Keeping a turn is free, a new role costs 3, deleting 4, inserting an
    empty one 3, and leaving a truncated turn in 3.  The result is empty, or user and assistant
    in turn behind at most one system turn.

    Columns: ``conv_id``, ``gaps`` (turn numbers missing), the counts ``blank``,
    ``duplicate``, ``truncated`` and ``illegal`` (neighbours that may not follow one another),
    ``cost``, ``audit`` (initials of the edits), ``repaired_sha256`` (of the ``role:text`` lines)
    and ``turns`` (the repaired ones; NULL unless ``keep_turns``).  A NULL role or text counts
    as one space, rows with a NULL ``conv_id`` are one conversation, and an empty table gives no rows.

    A task reads its conversations as a sorted stream.  Without ``keep_turns`` it holds a few
    bytes for each turn, however long a conversation is; texts beyond 32 MB wait on disk.
    """
    space = F.lit(" ")
    rows = (turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    counts = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    result = (", ".join(f"{c} long" for c in counts)
              + ", audit string, repaired_sha256 string, turns array<struct<role: string, text: string>>")
    text = pa.string()
    schema = pa.schema([*[(c, pa.int64()) for c in counts], ("audit", text), ("repaired_sha256", text),
                        ("turns", pa.list_(pa.struct([("role", text), ("text", text)])))])

    def work(batches):
        stream = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
        done, size = [], 0
        for key, group in groupby(stream, key=lambda row: row[0]):
            done.append({"conv_id": key, **repair_one((row[1:] for row in group), keep_turns)})
            size += len(done[-1]["audit"])
            if len(done) >= 1000 or size > 1 << 20:
                yield pa.RecordBatch.from_pylist(done, schema)
                done, size = [], 0
        yield pa.RecordBatch.from_pylist(done, schema)

    return rows.mapInArrow(work, result)
