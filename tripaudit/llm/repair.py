"""Conversations brought back into a regular order of turns at the least cost.

A repaired conversation is empty, or an optional system message followed by
pairs of a user's and an assistant's. Its rows are kept, given another role or
deleted, and empty messages are inserted. Which edits are cheapest is found row
by row: for each point the conversation may have reached, the cheapest way there
survives (the Viterbi algorithm). Survivors branch off from each other like a
tree. As soon as all of them descend from one edit, everything up to it is
settled, leaves the tree and is passed on. So memory holds only what is still
open, not the conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: Points that a conversation can have reached, by what a message there leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
_ENDS = (START, ASSISTANT)

EDITS = "conv_id long, turn long, old_role string, role string, text string, fault string, edit string, cost long"


class Step:
    """One edit of a survivor's way; ``refs`` counts the steps and survivors that build on it."""

    __slots__ = ("before", "edit", "row", "role", "cost", "length", "refs")

    def __init__(self, before: Step | None, edit: str, row: tuple | None, role: str | None, cost: int):
        self.before, self.edit, self.row, self.role, self.refs = before, edit, row, role, 0
        self.cost = cost + (before.cost if before else 0)
        self.length = before.length + 1 if before else 0
        if before:
            before.refs += 1


def _release(step: Step | None) -> None:
    """Forget a way that nothing builds on any more."""
    while step and not step.refs:
        before, step.before = step.before, None
        if before:
            before.refs -= 1
        step = before


def _first(a: Step, b: Step) -> bool:
    """Whether ``a`` is better: cheaper, or as cheap with edits that come first in the alphabet.

    Ways are compared from where they part. Of two equally cheap ways to one
    point, neither can be the beginning of the other.
    """
    if a.cost != b.cost:
        return a.cost < b.cost
    x = y = ""
    while a is not b:
        longer = a.length - b.length
        if longer >= 0:
            x, a = a.edit, a.before
        if longer <= 0:
            y, b = b.edit, b.before
    return x < y


class Repair:
    """The survivors of one conversation."""

    def __init__(self) -> None:
        self.root = Step(None, "", None, None, 0)
        self.ways: dict[int, Step] = {START: self.root}
        self.root.refs += 1
        self.patience = 64

    def _offer(self, ways: dict[int, Step], point: int, step: Step) -> bool:
        held = ways.get(point)
        if held and not _first(step, held):
            _release(step)
            return False
        step.refs += 1
        ways[point] = step
        if held:
            held.refs -= 1
            _release(held)
        return True

    def _insert(self) -> None:
        """Insertions that reach a point more cheaply; a third in a row can't."""
        for _ in range(2):
            for point, step in list(self.ways.items()):
                role, after = _NEXT[point]
                if self.ways.get(point) is step:
                    self._offer(self.ways, after, Step(step, INSERT, None, role, INSERT_COST))

    def add(self, row: tuple) -> Iterator[Step]:
        """Take in ``(turn, role, text, fault)``; yields the edits that are settled by now."""
        self._insert()
        _, role, _, fault = row
        ways: dict[int, Step] = {}
        for point, step in self.ways.items():
            self._offer(ways, point, Step(step, DELETE, row, None, DELETE_COST))
            if fault not in (BLANK, DUPLICATE):
                extra = TRUNCATED_COST if fault else 0
                if (point, role[:1]) in _AFTER:
                    self._offer(ways, _AFTER[point, role[:1]], Step(step, KEEP, row, role, extra))
                other, after = _NEXT[point]
                if other[0] != role[:1]:
                    self._offer(ways, after, Step(step, REROLE, row, other, REROLE_COST + extra))
        # From after a reply, all goes on as from the start but for a system message, which can be deleted.
        # So ways that still have nothing to show and cost more than that are hopeless.
        reply = ways.get(ASSISTANT)
        for point, lead in ((START, DELETE_COST), (SYSTEM, 0)):
            if reply and point in ways and ways[point].cost > reply.cost + lead:
                step = ways.pop(point)
                step.refs -= 1
                _release(step)
        self._replace(ways)
        if max(s.length for s in ways.values()) - self.root.length >= self.patience:
            yield from self._settled()

    def _replace(self, ways: dict[int, Step]) -> None:
        old, self.ways = self.ways, ways
        for step in old.values():
            step.refs -= 1
            _release(step)

    def _settled(self) -> Iterator[Step]:
        """Cut off the edits that all survivors share."""
        way, step = [], next(iter(self.ways.values()))
        while step is not self.root:
            way.append(step)
            step = step.before
        done = []
        while way and self.root.refs == 1:
            self.root = way.pop()
            done.append(self.root)
            self.root.before = None
        # Look again when as much is open once more, so that looking costs little.
        self.patience = max(64, 2 * len(way))
        return iter(done)

    def finish(self) -> Iterator[Step]:
        """The edits still open once all rows are in."""
        self._insert()
        ends: dict[int, Step] = {}
        for point in _ENDS:
            if point in self.ways:
                self._offer(ends, START, Step(self.ways[point], "", None, None, 0))
        self._replace(ends)
        yield from (s for s in self._settled() if s.edit)


def _fault(text: Column, times: Column) -> Column:
    """The first fault of a row: without text, said before, or broken off."""
    said = F.rtrim(text, F.lit(" \t\n\x0b\f\r"))
    return (F.when(said == "", BLANK).when(times > 1, DUPLICATE)
            .when(~F.substring(said, -1, 1).isin(".", "!", "?"), TRUNCATED))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that put each conversation in order, one row per edit, in order.

    ``turns`` has ``conv_id, turn, role, text``; rows are taken by turn, nulls
    first, those of one turn by role and text. Null roles and texts count as one
    space. ``edit`` is ``K`` (keep), ``R`` (other role), ``D`` (delete) or ``I``
    (insert an empty message); of equally cheap repairs, the one whose edits
    come first in the alphabet is chosen. ``role`` is null for deleted rows and
    ``old_role`` for inserted ones. ``cost`` includes what a broken-off text
    costs if it stays. Rows of one conversation stay together and in order in
    their partition. Repeats are marked before, spread over all tasks; the edits
    of one conversation are found by one task that reads its rows as a stream.
    """
    space = F.lit(" ")
    turns = turns.select("conv_id", "turn", *(F.coalesce(c, space).alias(c) for c in ("role", "text")))
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = turns.withColumn("fault", _fault(F.col("text"), F.row_number().over(seen)))
    # Each conversation in one partition; of equal rows, the first said one comes first.
    rows = rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text", F.col("fault").eqNullSafe(DUPLICATE))

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "turn", "old_role", "role", "text", "fault", "edit", "cost"]
        types = [pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64()]

        def found() -> Iterator[tuple]:
            stream = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)
            for conv, own in groupby(stream, lambda r: r[0]):
                repair, paid = Repair(), 0
                for step in chain(chain.from_iterable(repair.add(row[1:]) for row in own), repair.finish()):
                    turn, role, text, fault = step.row or (None, None, "", None)
                    yield conv, turn, role, step.role, text, fault, step.edit, step.cost - paid
                    paid = step.cost

        out: list[tuple] = []
        for row in found():
            out.append(row)
            if len(out) >= 1000:
                yield _batch(out, types, names)
                out = []
        if out:
            yield _batch(out, types, names)

    return rows.mapInArrow(edits, EDITS)


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


DIGESTS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


def repair_digests(edits: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the repair's cost and edits, and a digest of the result.

    ``edits`` comes straight from ``repair_conversations``. ``gaps`` counts
    turns missing between the first and the last, ``illegal`` the neighbouring
    rows whose roles don't follow each other.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in DIGESTS.split(", ")]
        types = [pa.int64()] * 7 + [pa.string()] * 2
        stream = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)
        out: list[tuple] = []
        for conv, own in groupby(stream, lambda r: r[0]):
            faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
            first = last = before = None
            turns = illegal = cost = 0
            audit, result = [], None
            for _, turn, old_role, role, text, fault, edit, price in own:
                audit.append(edit)
                cost += price
                if edit != INSERT:
                    if fault:
                        faults[fault] += 1
                    illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                    before = old_role[:1]
                    if turn is not None and turn != last:
                        first, last, turns = turn if first is None else first, turn, turns + 1
                if role is not None:
                    said = f"{role}:{text}".encode()
                    if result is None:
                        result = hashlib.sha256(said)
                    else:
                        result.update(b"\n" + said)
            gaps = last - first + 1 - turns if turns else 0
            out.append((conv, gaps, *faults.values(), illegal, cost, "".join(audit),
                        (result or hashlib.sha256()).hexdigest()))
            if len(out) >= 1000:
                yield _batch(out, types, names)
                out = []
        if out:
            yield _batch(out, types, names)

    return edits.mapInArrow(digest, DIGESTS)
