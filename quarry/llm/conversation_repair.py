"""Least repairs of conversations whose turns are missing, doubled, cut off or out of order.

A sound conversation starts with an optional system turn, followed by one or more pairs of a user and
an assistant turn; having no turns at all is sound too. The repair is the lightest derivation of
such a conversation from the given turns. Its items say "the turns before number i are dealt with, and
the dialogue now stands after a turn of this kind". A deduction joins an item with the next turn by one
edit, or with an inserted turn, and adds to its value, the pair of cost and list of edits. Values never
fall along a deduction and keep their order, so an agenda that pops the least value first settles each
item for good, and ends when the goal item is popped.

Conversations may be longer than a task's memory. Their turns stream past in order, and blocks of them
are repaired one after another: all that goes on to the next block is the least value of every kind of
ending, with a running hash of its repaired text.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
# Kinds of ending, by the initial of the last turn's role, and the initials that may come next.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
SOUND = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
SPACES = "\x20\x09\x0a\x0b\x0c\x0d"
# Turns repaired together.
BLOCK = 500


@dataclass
class Turn:
    role: str
    text: str
    fault: str  # "blank", "duplicate", "truncated" or ""


@dataclass
class Ending:
    """The least repair so far that ends in one kind: its cost, its edits and the hash of its text."""

    cost: int = 0
    edits: str = ""
    text: "hashlib._Hash" = field(default_factory=hashlib.sha256)


def deductions(kind: str, turn: Turn | None) -> Iterator[tuple[int, str, str, str | None]]:
    """What follows from an item and the next turn: (cost, edit, new kind, role of the turn it adds)."""
    for initial in NEXT[kind]:
        if initial in ROLES:
            yield INSERT, "I", initial, ROLES[initial]
    if turn is None:
        return
    yield DELETE, "D", kind, None
    if turn.fault in ("blank", "duplicate"):
        return
    extra = TRUNCATED if turn.fault == "truncated" else 0
    for initial in NEXT[kind]:
        if turn.role[:1] == initial:
            yield KEEP + extra, "K", initial, turn.role
        if initial in ROLES:
            yield REROLE + extra, "R", initial, ROLES[initial]


def repair_block(endings: dict[str, Ending], turns: list[Turn], last: bool) -> dict[str, Ending]:
    """The least repair by every kind of ending after these turns; after the last ones, only the least sound one."""
    agenda = [(e.cost, e.edits, 0, kind, ()) for kind, e in endings.items()]
    heapq.heapify(agenda)
    settled, goals = {}, {}
    while agenda and len(goals) < (1 if last else len(NEXT)):
        cost, edits, at, kind, reason = heapq.heappop(agenda)
        if (at, kind) in settled:
            continue
        settled[at, kind] = reason
        if at == len(turns) and (kind in SOUND or not last):
            goals[kind] = cost, edits
        for added, edit, new, role in deductions(kind, turns[at] if at < len(turns) else None):
            item = (at + (edit != "I"), new)
            if item not in settled:
                heapq.heappush(agenda, (cost + added, edits + edit, *item, (at, kind, edit, role)))
    return {kind: Ending(*value, repaired_text(endings, turns, settled, kind)) for kind, value in goals.items()}


def repaired_text(endings: dict[str, Ending], turns: list[Turn], settled: dict, kind: str) -> "hashlib._Hash":
    """The running hash of ``role:text`` lines, along the deductions that led to an ending of this kind."""
    at, steps = len(turns), []
    while reason := settled[at, kind]:
        steps.append(reason)
        at, kind = reason[:2]
    text = endings[kind].text.copy()
    for at, before, edit, role in reversed(steps):
        if role is not None:
            line = f"{role}:{turns[at].text if edit != 'I' else ''}"
            text.update((("\n" if before else "") + line).encode())
    return text


def repair(turns: Iterable[Turn]) -> Ending:
    """The least repair of one conversation; of equally cheap ones, the one whose edits sort first."""
    endings, settled_edits, block = {"": Ending()}, [], []
    for turn in turns:
        if len(block) == BLOCK:
            endings, block = repair_block(endings, block, last=False), []
            # What all endings have in common is decided and need not be compared again.
            shared = os.path.commonprefix([e.edits for e in endings.values()])
            settled_edits.append(shared)
            for ending in endings.values():
                ending.edits = ending.edits[len(shared) :]
        block.append(turn)
    (best,) = repair_block(endings, block, last=True).values()
    return Ending(best.cost, "".join(settled_edits) + best.edits, best.text)


class Report:
    """Counts the faults of a conversation while its turns pass by."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(FAULTS, 0)
        self.numbers, self.first, self.last, self.role = 0, None, None, None

    def watch(self, rows: Iterable[tuple]) -> Iterator[Turn]:
        for number, role, text, repeated in rows:
            if number is not None and number != self.last:
                self.numbers, self.last = self.numbers + 1, number
                self.first = number if self.first is None else self.first
            said = text.rstrip(SPACES)
            fault = "blank" if not said else "duplicate" if repeated else "truncated" if said[-1] not in ".!?" else ""
            if fault:
                self.counts[fault] += 1
            if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
                self.counts["illegal"] += 1
            self.role = role
            yield Turn(role, text, fault)

    def gaps(self) -> int:
        return self.last - self.first + 1 - self.numbers if self.numbers else 0


FAULTS = ("blank", "duplicate", "truncated", "illegal")
RESULTS = ("gaps", *FAULTS, "cost", "audit", "repaired_sha256")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults and its least repair.

    ``turns`` has conv_id, turn, role and text; other columns are not read. Turns go by number, nulls
    first, and those with one number by role and text. A null role or text counts as one space.
    ``conversations`` (conv_id) names conversations that get a row even without any turn.

    * gaps: turn numbers missing between the lowest and the highest.
    * blank, duplicate, truncated: turns whose first fault is to hold only white space, to repeat the
      role and text of an earlier turn, or not to end in ``.``, ``!`` or ``?``.
    * illegal: neighbours whose roles may not follow each other.
    * cost, audit: the least repair and its edits in order. K keeps a turn, R gives it the role user or
      assistant (1), D deletes it (2), I inserts an empty turn (5). Blank and duplicate turns must
      go, and a truncated turn that stays costs 5 more. Of equally cheap repairs, the audit that sorts
      first is taken.
    * repaired_sha256: hash of the repaired turns, ``role:text`` joined by line breaks.

    A null conv_id is a conversation of its own. A conversation without turns has zeros and empty texts.
    """
    spaced = turns.select(
        "conv_id", "turn", *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")), F.lit(True).alias("present")
    )
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = spaced.withColumn("repeated", F.row_number().over(earlier) > 1)
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(False).alias("present")), allowMissingColumns=True)
    names = ["conv_id", "turn", "role", "text", "repeated", "present"]
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text", "repeated")]
    lined_up = rows.select(names).repartition("conv_id").sortWithinPartitions(*order)
    types = ["long"] * 6 + ["string"] * 2
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, " + ", ".join(map(" ".join, zip(RESULTS, types)))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ([batch[name] for name in names] for batch in batches if batch.num_rows)
        if (first := next(columns, None)) is None:
            return
        kinds = [first[0].type, *[pa.int64()] * 6, *[pa.string()] * 2]
        every = (row for batch in chain([first], columns) for row in zip(*(column.to_pylist() for column in batch)))
        results = (repaired_row(conv_id, rows) for conv_id, rows in groupby(every, key=lambda row: row[0]))
        while some := list(islice(results, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(*x) for x in zip(zip(*some), kinds)], names=["conv_id", *RESULTS])

    return lined_up.mapInArrow(repaired, schema)


def repaired_row(conv_id: object, rows: Iterable[tuple]) -> tuple:
    """The result of one conversation from its rows in order."""
    report = Report()
    best = repair(report.watch(row[1:5] for row in rows if row[5]))
    return conv_id, report.gaps(), *report.counts.values(), best.cost, best.edits, best.text.hexdigest()
