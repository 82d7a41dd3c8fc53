"""Repairs the structure of conversations at the least cost.

A sound conversation is one optional system turn, then questions and answers in
turn: ``(s?(ua)+)?`` in the initials of its roles. Turns may be deleted, given
another role or inserted, each at a cost. All repairs are followed at once, as
a generalised LR parser follows all readings of a sentence: the stacks share
their history, and those with the same top are merged into the one with the
least cost and, among these, the least audit, the text of edits made.

The grammar is left-recursive, so a stack is reduced to one of four tops and a
conversation needs the same memory however long it is. Every top also carries
the running hash of the turns it would keep.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANK = " \t\n\x0b\x0c\r"
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
ROLES = {"u": "user", "a": "assistant"}
#: The top of the stack after shifting a role's initial and reducing.
SHIFTS = {
    ("start", "s"): "system",
    ("start", "u"): "asked",
    ("system", "u"): "asked",
    ("asked", "a"): "answered",
    ("answered", "u"): "asked",
}
ACCEPTING = ("start", "answered")
SOUND_PAIRS = {"su", "ua", "au"}
#: Any top can go on as any other does after two insertions and one deletion, so stacks dearer than that are dropped.
SLACK = 2 * INSERT + DELETE
#: Length of an audit at which the part that all stacks share is put aside.
SHARED = 4096

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


@dataclass
class Stack:
    """What leads to one top: its cost, its edits since the shared ones, and the hash of its turns."""

    cost: int
    audit: str
    turns: hashlib._Hash
    empty: bool = True

    def edit(self, cost: int, letter: str, turn: str | None = None) -> Stack:
        if turn is None:
            return Stack(self.cost + cost, self.audit + letter, self.turns, self.empty)
        turns = self.turns.copy()
        turns.update(turn.encode() if self.empty else b"\n" + turn.encode())
        return Stack(self.cost + cost, self.audit + letter, turns, False)


class Parser:
    """Follows the repairs of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.shared: list[str] = []
        self.tops = {"start": Stack(0, "", hashlib.sha256())}
        self._insert()

    @staticmethod
    def _merge(tops: dict[str, Stack], top: str, stack: Stack) -> bool:
        other = tops.get(top)
        if other and (other.cost, other.audit) <= (stack.cost, stack.audit):
            return False
        tops[top] = stack
        return True

    def _insert(self) -> None:
        """Add the stacks that inserted turns lead to."""
        waiting = list(self.tops)
        while waiting:
            top = waiting.pop()
            for initial, role in ROLES.items():
                after = SHIFTS.get((top, initial))
                if after and self._merge(self.tops, after, self.tops[top].edit(INSERT, "I", f"{role}:")):
                    waiting.append(after)

    def read(self, role: str, text: str, fault: str | None) -> None:
        tops: dict[str, Stack] = {}
        for top, stack in self.tops.items():
            self._merge(tops, top, stack.edit(DELETE, "D"))
            if fault in ("blank", "duplicate"):
                continue
            extra = TRUNCATED if fault == "truncated" else 0
            kept = SHIFTS.get((top, role[:1]))
            if kept:
                self._merge(tops, kept, stack.edit(extra, "K", f"{role}:{text}"))
            for initial, other in ROLES.items():
                after = SHIFTS.get((top, initial))
                if after:
                    self._merge(tops, after, stack.edit(REROLE + extra, "R", f"{other}:{text}"))
        limit = min(s.cost for s in tops.values()) + SLACK
        self.tops = {top: s for top, s in tops.items() if s.cost <= limit}
        self._insert()
        if max(len(s.audit) for s in self.tops.values()) > SHARED:
            same = os.path.commonprefix([s.audit for s in self.tops.values()])
            self.shared.append(same)
            for stack in self.tops.values():
                stack.audit = stack.audit[len(same) :]

    def result(self) -> tuple[int, str, str]:
        best = min((self.tops[t] for t in ACCEPTING if t in self.tops), key=lambda s: (s.cost, s.audit))
        return best.cost, "".join(self.shared) + best.audit, best.turns.hexdigest()


def _order() -> list[Column]:
    """Turns in order, those without a number first; equal numbers by role and text."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def _ordered(turns: DataFrame, *others: str) -> DataFrame:
    """Turns of each conversation together and in order, with the first fault of each."""
    known = turns.select(
        F.col("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).repartition("conv_id")
    # The repartitioning also serves this window, which only sorts.
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    written = F.rtrim("text", F.lit(BLANK))
    fault = (
        F.when(written == "", "blank").when(again, "duplicate").when(~F.right(written, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return known.withColumn("fault", fault)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (conv_id, turn, role, text).

    ``gaps`` counts missing turn numbers between the first and the last.
    ``blank``, ``duplicate`` (role and text as in an earlier turn) and
    ``truncated`` (no closing mark at the end) count the first fault of each
    turn, and ``illegal`` the neighbours whose roles do not follow each other.
    Blank and duplicate turns must be deleted; keeping a truncated one costs 3
    more. ``cost`` and ``audit`` tell the cheapest edits: K keep, R new role,
    D delete, I insert. ``repaired_sha256`` is the hash of the repaired
    ``role:text`` lines.

    Null roles and texts count as empty, null turns come first, and turns of
    equal number are ordered by role and text. Rows without a ``conv_id`` form
    one conversation. Other columns are ignored; no rows give no rows.
    """
    name = turns.schema["conv_id"].dataType.simpleString()
    ordered = _ordered(turns).sortWithinPartitions("conv_id", *_order())

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, rows, here, state = None, [], None, None

        def close() -> None:
            first, last, distinct, faults, illegal, parser = state[:6]
            cost, audit, digest = parser.result()
            gaps = last - first + 1 - distinct if distinct else 0
            rows.append((here, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, digest))

        def out() -> pa.RecordBatch:
            kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
            names = ["conv_id", *COUNTS, "audit", "repaired_sha256"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv != here:
                    if state:
                        close()
                    # first and last turn, distinct turns, faults, illegal neighbours, parser, initial before
                    here, state = conv, [None, None, 0, dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, Parser(), None]
                if turn is not None:
                    state[0] = turn if state[0] is None else state[0]
                    state[2] += turn != state[1]
                    state[1] = turn
                if fault:
                    state[3][fault] += 1
                state[4] += state[6] is not None and state[6] + role[:1] not in SOUND_PAIRS
                state[6] = role[:1]
                state[5].read(role, text, fault)
            if len(rows) > 10_000:
                yield out()
                rows.clear()
        if state:
            close()
            yield out()

    counts = ", ".join(f"{c} long" for c in COUNTS)
    return ordered.mapInArrow(parse, f"conv_id {name}, {counts}, audit string, repaired_sha256 string")


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) after the edits that ``repair_conversations`` found; turns count from 0."""
    inside = Window.partitionBy("conv_id").orderBy("at")
    rank = Window.partitionBy("conv_id").orderBy(*_order())
    read = _ordered(turns).withColumn("read", F.row_number().over(rank))
    edits = repairs.select("conv_id", F.posexplode(F.split("audit", "")).alias("at", "edit")).filter("edit != ''")
    edits = edits.withColumn("read", F.when(F.col("edit") != "I", F.count(F.when(F.col("edit") != "I", 1)).over(inside)))
    both = edits.alias("e").join(
        read.alias("r"), F.col("e.conv_id").eqNullSafe(F.col("r.conv_id")) & (F.col("e.read") == F.col("r.read")), "left"
    )
    kept = both.filter("edit != 'D'").select("e.conv_id", "at", "edit", "role", F.coalesce("text", F.lit("")).alias("text"))
    system = (F.col("edit") == "K") & F.col("role").startswith("s")
    place = F.count(F.when(~system, 1)).over(inside)
    role = F.when(F.col("edit") == "K", F.col("role")).when(place % 2 == 1, "user").otherwise("assistant")
    return kept.select("conv_id", (F.row_number().over(inside) - 1).alias("turn"), role.alias("role"), "text")
