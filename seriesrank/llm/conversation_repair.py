"""Repair the turns of conversations with the cheapest edits.

A usable conversation has at most one ``system`` turn, first, followed by pairs
of ``user`` and ``assistant`` turns; an empty one will do as well. Turns are
kept (free), given the role ``user`` or ``assistant`` (2) or deleted (3), and
empty ``user`` or ``assistant`` turns are inserted (2). Blank turns and
repetitions must go; a truncated turn that stays costs 1.

The edits are a shortest path over four states, found by the Viterbi algorithm
while the turns stream by. Every state keeps the best path into it as a branch
of one tree of back pointers. A node lives as long as a branch refers to it, and
as soon as all branches pass through one node, the edits up to it are final and
leave the tree. Equally cheap paths are told apart by their whole undecided
edits: the first in ASCII order wins. Their order is carried along as ranks,
which is enough, since two different lists of edits for the same turns always
differ before either of them ends.

Scale notes. One shuffle brings a conversation's turns together and sorts them on
disk. A task holds the undecided turns of one conversation at a time, usually a few.
Edits depend on all turns before them, so one conversation is never split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}

# What the repaired turns so far end with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)

# What it costs at most to go on from the first state as one would from the second.
_DETOUR = {
    NOTHING: {SYSTEM: 0, USER: 2, ASSISTANT: 0},
    SYSTEM: {NOTHING: 4, USER: 2, ASSISTANT: 4},
    USER: {NOTHING: 5, SYSTEM: 2, ASSISTANT: 2},
    ASSISTANT: {NOTHING: 3, SYSTEM: 0, USER: 2},
}
_CLOSING = {NOTHING: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}

EDIT_SCHEMA = "conv_id {kind}, position long, edit string, turn long, fault string, role string, text string"
REPORT_SCHEMA = (
    "conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)


class Turn(NamedTuple):
    """One turn of a conversation, with its first fault if it has one."""

    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    """One edit; ``turn`` is None for an inserted turn, ``role`` and ``text`` are None for a deleted one."""

    edit: str
    turn: Turn | None
    role: str | None
    text: str | None


def _next_speaker(state: int) -> int:
    return ASSISTANT if state == USER else USER


@cache
def _moves(initial: str, fault: str | None) -> list[list[tuple[int, int, str]]]:
    """For each state, the cheapest edits that take a turn to each next state: (next state, cost, edits)."""
    moves = []
    for start in (NOTHING, SYSTEM, USER, ASSISTANT):
        best: dict[int, tuple[int, str]] = {}
        state = start
        for inserted in range(3):
            if inserted:
                state = _next_speaker(state)
            speaker, kept = _next_speaker(state), int(fault == TRUNCATED)
            ways = [(state, COSTS[DELETE], DELETE)]
            if fault not in (BLANK, DUPLICATE):
                ways.append((speaker, COSTS[REROLE] + kept, REROLE))
                if initial == {USER: "u", ASSISTANT: "a"}[speaker]:
                    ways.append((speaker, kept, KEEP))
                if initial == "s" and state == NOTHING:
                    ways.append((SYSTEM, kept, KEEP))
            for after, cost, edit in ways:
                way = (COSTS[INSERT] * inserted + cost, INSERT * inserted + edit)
                best[after] = min(best.get(after, way), way)
        moves.append([(after, *way) for after, way in best.items()])
    return moves


class _Node:
    """Edits of one turn in the tree of back pointers; ``branches`` are the living nodes that follow it."""

    __slots__ = ("parent", "edits", "turn", "branches")

    def __init__(self, parent: _Node | None, edits: str, turn: Turn | None) -> None:
        self.parent, self.edits, self.turn = parent, edits, turn
        self.branches: list[_Node] = []
        if parent is not None:
            parent.branches.append(self)


class Repair:
    """Decides the edits of one conversation whose turns arrive in order."""

    def __init__(self) -> None:
        self._root = _Node(None, "", None)
        self._survivors = {NOTHING: (0, 0, self._root)}
        self._last = NOTHING

    def add(self, turn: Turn) -> Iterator[Edit]:
        """Take the next turn; give the edits that are final by now."""
        moves = _moves(turn.role[:1], turn.fault)
        best: dict[int, tuple[int, int, str, _Node]] = {}
        for state, (cost, rank, node) in self._survivors.items():
            for after, more, edits in moves[state]:
                way = (cost + more, rank, edits, node)
                if after not in best or way[:3] < best[after][:3]:
                    best[after] = way
        useful = [
            state
            for state, way in best.items()
            if all(way[0] <= best[other][0] + _DETOUR[other][state] for other in best if other != state)
        ]
        useful.sort(key=lambda state: best[state][1:3])
        before = [node for _, _, node in self._survivors.values()]
        self._survivors = {
            state: (best[state][0], rank, _Node(best[state][3], best[state][2], turn)) for rank, state in enumerate(useful)
        }
        for node in before:
            self._release(node)
        while len(self._root.branches) == 1:
            self._root = self._root.branches[0]
            self._root.parent = None
            yield from self._told(self._root.edits, self._root.turn)

    def _release(self, node: _Node) -> None:
        while not node.branches and node.parent is not None:
            node.parent.branches.remove(node)
            node = node.parent

    def finish(self) -> Iterator[Edit]:
        """Give the edits that are left when no turn follows."""
        state, (_, _, node) = min(
            self._survivors.items(), key=lambda kept: (kept[1][0] + COSTS[INSERT] * len(_CLOSING[kept[0]]), kept[1][1])
        )
        path = []
        while node is not self._root:
            path.append(node)
            node = node.parent
        for node in reversed(path):
            yield from self._told(node.edits, node.turn)
        yield from self._told(_CLOSING[state], None)

    def _told(self, edits: str, turn: Turn | None) -> Iterator[Edit]:
        for edit in edits:
            if edit == DELETE:
                yield Edit(edit, turn, None, None)
                continue
            if edit == KEEP and turn.role[:1] == "s":
                self._last = SYSTEM
                yield Edit(edit, turn, turn.role, turn.text)
                continue
            self._last = _next_speaker(self._last)
            role = "assistant" if self._last == ASSISTANT else "user"
            if edit == INSERT:
                yield Edit(edit, None, role, "")
            else:
                yield Edit(edit, turn, turn.role if edit == KEEP else role, turn.text)


def _first_fault(said_before: Column) -> Column:
    said = F.rtrim(F.col("text"), F.lit(SPACES))
    return (
        F.when(said == "", BLANK)
        .when(said_before, DUPLICATE)
        .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    )


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in one partition, in order, with their first fault."""
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    known = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    told = known.repartition("conv_id").withColumn("fault", _first_fault(F.row_number().over(same) > 1))
    return told.sortWithinPartitions("conv_id", *order)


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Turn | None]]:
    """All turns with their conversation; None closes a conversation."""
    current, started = None, False
    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("conv_id", "turn", "role", "text", "fault")]
        for conv_id, *turn in zip(*columns):
            if started and conv_id != current:
                yield current, None
            current, started = conv_id, True
            yield conv_id, Turn(*turn)
    if started:
        yield current, None


def _batches(rows: Iterable[tuple], schema: pa.Schema, most: int = 4096) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.record_batch(list(zip(*held)), schema=schema)
            held = []
    if held:
        yield pa.record_batch(list(zip(*held)), schema=schema)


def _edit_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    repair, position = Repair(), 0
    for conv_id, turn in _conversations(batches):
        for made in repair.add(turn) if turn else repair.finish():
            number, fault = (made.turn.turn, made.turn.fault) if made.turn else (None, None)
            yield conv_id, position, made.edit, number, fault, made.role, made.text
            position += 1
        if not turn:
            repair, position = Repair(), 0


class _Report:
    """Counts and digests of one conversation, taken while its turns and edits pass."""

    def __init__(self) -> None:
        self.repair = Repair()
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.first = self.last = self.initial = None
        self.numbers = self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.digest = hashlib.sha256()
        self.empty = True

    def add(self, turn: Turn) -> None:
        if turn.fault:
            self.faults[turn.fault] += 1
        if turn.turn is not None and turn.turn != self.last:
            self.first = turn.turn if self.first is None else self.first
            self.last = turn.turn
            self.numbers += 1
        if self.initial is not None and self.initial + turn.role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = turn.role[:1]
        self._note(self.repair.add(turn))

    def _note(self, edits: Iterable[Edit]) -> None:
        for made in edits:
            self.audit.append(made.edit)
            self.cost += COSTS[made.edit]
            if made.role is None:
                continue
            self.cost += bool(made.turn) and made.turn.fault == TRUNCATED
            self.digest.update(f"{'' if self.empty else chr(10)}{made.role}:{made.text}".encode())
            self.empty = False

    def row(self) -> tuple:
        self._note(self.repair.finish())
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def _report_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    report = _Report()
    for conv_id, turn in _conversations(batches):
        if turn:
            report.add(turn)
        else:
            yield conv_id, *report.row()
            report = _Report()


def _run(turns: DataFrame, rows, schema: str) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = schema.format(kind=turns.schema["conv_id"].dataType.simpleString())
    empty = turns.sparkSession.createDataFrame([], schema)
    arrow = to_arrow_schema(empty.schema)
    return _ordered_turns(turns).mapInArrow(lambda batches: _batches(rows(batches), arrow), schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """All edits that repair the conversations in ``turns`` (``conv_id, turn, role, text``), in order of ``position``.

    ``role`` and ``text`` are those of the repaired conversation, null for a
    deleted turn; an inserted turn has a null ``turn``. Turns are taken by their
    number, those without one first; equal numbers by role and text. A null
    role or text is empty, and rows without ``conv_id`` form one conversation.
    Other columns are left aside. An empty table gives no edits.
    """
    return _run(turns, _edit_rows, EDIT_SCHEMA)


def report_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cost and kinds of its edits and a checksum of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose
    roles may not follow each other, and ``repaired_sha256`` is taken over the
    lines ``role:text``. Rows are read as by ``repair_conversations``.
    """
    return _run(turns, _report_rows, REPORT_SCHEMA)
