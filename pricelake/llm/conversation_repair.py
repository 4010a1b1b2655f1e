"""Conversations repaired at the least cost, so that a user and an assistant take turns."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricelake.llm.workers import ship_package

SPACE = " \t\n\v\f\r"
KEEP_TRUNCATED, REROLE, DELETE, INSERT = 5, 1, 2, 5
#: What was put out last: nothing yet, the system's turn, a user's or an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
#: Who may speak next.
NEXT = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
AFTER = {"user": USER, "assistant": ASSISTANT}
#: Most that the first state pays above the second, whatever turns follow. A survivor that costs
#: more than another one plus this cannot win any more.
EXTRA = {
    (ASSISTANT, START): DELETE,
    (ASSISTANT, SYSTEM): 0,
    (ASSISTANT, USER): INSERT,
    (USER, START): INSERT + DELETE,
    (USER, SYSTEM): INSERT,
    (USER, ASSISTANT): INSERT,
    (START, SYSTEM): 0,
    (START, USER): INSERT,
    (START, ASSISTANT): 0,
    (SYSTEM, USER): INSERT,
    (SYSTEM, ASSISTANT): 2 * INSERT,
    (SYSTEM, START): 2 * INSERT,
}
#: What the end of a conversation asks for: a complete exchange, or nothing at all.
ENDINGS = (
    (START, ASSISTANT, 0, ""),
    (SYSTEM, ASSISTANT, 2 * INSERT, "II"),
    (USER, ASSISTANT, INSERT, "I"),
    (ASSISTANT, ASSISTANT, 0, ""),
)
EDIT_COLUMNS = "place long, turn long, fault string, edit string, old_role string, role string, text string"
REPORT_COLUMNS = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)
BATCH_ROWS = 1000


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Survivor:
    """The cheapest way to one state: its last edits, the turn they deal with and what came before."""

    __slots__ = ("before", "edits", "turn", "after")

    def __init__(self, before: Survivor | None, edits: str, turn: Turn | None):
        self.before, self.edits, self.turn, self.after = before, edits, turn, 0
        if before:
            before.after += 1


@lru_cache(maxsize=64)
def moves(initial: str, fault: str | None) -> tuple[tuple[int, int, int, str], ...]:
    """(from, to, cost, edits) for one turn: insertions before it and what happens to it.

    Edits are written as initials: D for delete, I for insert, K for keep, R for another role.
    """
    found, late = [], KEEP_TRUNCATED if fault == "truncated" else 0
    for first in STATES:
        state, cost, edits = first, 0, ""
        while True:
            found.append((first, state, cost + DELETE, edits + "D"))
            if fault not in ("blank", "duplicate"):
                wanted = NEXT[state]
                if initial == wanted[0]:
                    found.append((first, AFTER[wanted], cost + late, edits + "K"))
                else:
                    found.append((first, AFTER[wanted], cost + late + REROLE, edits + "R"))
                if initial == "s" and state == START:
                    found.append((first, SYSTEM, cost + late, edits + "K"))
            if len(edits) == 2:  # more insertions only lead to a state that was passed before
                break
            state, cost, edits = AFTER[NEXT[state]], cost + INSERT, edits + "I"
    return tuple(found)


class Repair:
    """Finds the cheapest edits of one conversation, turn by turn.

    Of all ways to each state only the cheapest survives, of equal ones the first in ASCII order of
    all its edits. Survivors are ranked in that order, which a further turn can only refine: no
    edits of one are the beginning of another's, since all deal with the same turns. So equal costs
    are settled by complete comparison without going back.

    Survivors share their past in a tree whose nodes count what follows them. Once all of them
    come from one node, the edits up to there are settled and given out, so only turns whose
    edits are still open are held. That can be many where the end of a conversation decides what
    its beginning becomes, as among turns of one speaker.
    """

    def __init__(self):
        self.root = Survivor(None, "", None)
        self.root.after = 1
        self.ways = {START: (0, 0, self.root)}
        self.state, self.place = START, 0

    def take(self, turn: Turn) -> Iterator[tuple]:
        """Go on by one turn; gives the edits that this settles, as rows of EDIT_COLUMNS."""
        return self.step(moves(turn.role[:1], turn.fault), turn)

    def end(self) -> Iterator[tuple]:
        """The remaining edits, once there are no more turns."""
        return self.step(ENDINGS, None)

    def step(self, found: Iterable[tuple[int, int, int, str]], turn: Turn | None) -> Iterator[tuple]:
        best: dict[int, tuple[int, int, str, Survivor]] = {}
        for first, last, cost, edits in found:
            if first in self.ways:
                total, rank, before = self.ways[first]
                way = total + cost, rank, edits, before
                if last not in best or way[:3] < best[last][:3]:
                    best[last] = way
        alive = [
            (rank, edits, cost, state, Survivor(before, edits, turn))
            for state, (cost, rank, edits, before) in best.items()
            if not any(best[rival][0] + EXTRA[rival, state] < cost for rival in best if rival != state)
        ]
        alive.sort(key=lambda way: way[:2])
        for *_, survivor in alive:
            survivor.after += 1
        for *_, old in self.ways.values():
            old.after -= 1
            while not old.after and old.before:
                old = old.before
                old.after -= 1
        self.ways = {state: (cost, rank, survivor) for rank, (_, _, cost, state, survivor) in enumerate(alive)}
        return self.settled()

    def settled(self) -> Iterator[tuple]:
        """Edits up to the last node that all survivors come from."""
        survivors = [survivor for *_, survivor in self.ways.values()]
        path, node = [], survivors[0]
        if self.root.after == 1:
            while node is not self.root:
                path.append(node)
                node = node.before
        while path and self.root.after == 1:
            self.root = path.pop()
            self.root.before = None
            yield from self.written(self.root)
            if self.root in survivors:
                break

    def written(self, node: Survivor) -> Iterator[tuple]:
        for edit in node.edits:
            turn, role = node.turn, NEXT[self.state]
            if edit == "I":
                row = None, None, "Insert", None, role, ""
            elif edit == "D":
                row = turn.turn, turn.fault, "Delete", turn.role, None, turn.text
            elif edit == "R":
                row = turn.turn, turn.fault, "Rerole", turn.role, role, turn.text
            else:
                row = turn.turn, turn.fault, "Keep", turn.role, turn.role, turn.text
            if edit == "K" and self.state == START and turn.role[0] == "s":
                self.state = SYSTEM
            elif edit != "D":
                self.state = AFTER[role]
            yield self.place, *row
            self.place += 1


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def batches_of(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, BATCH_ROWS)):
        columns = zip(*part, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits after which a user and an assistant take turns in every conversation.

    ``turns`` has conv_id, turn, role and text. A repaired conversation is empty, or exchanges of a
    user's and an assistant's turn, with a system turn before them or not; only the first letter of
    a role counts. The first fault of a turn counts: ``blank`` (nothing but white space),
    ``duplicate`` (role and text stood earlier in the conversation), ``truncated`` (does not end
    with a full stop, exclamation or question mark). Keeping a turn is free, another role costs 1,
    deleting 2, inserting an empty turn 5; blank and duplicate turns must go, and truncated ones
    that stay cost 5 more. Of equally cheap repairs the one whose edits have the first initials in
    ASCII order is taken.

    Returns one row per edit: conv_id, place (from 0), turn, fault, edit (Keep, Rerole, Delete or
    Insert), old_role, role (NULL if deleted) and text. The rows of a conversation stand together
    and in order.

    Turns are read in order, those without a number first, those with the same number by role and
    text. NULL roles and texts count as one space. Turns without a conv_id are one conversation. An
    empty input gives no rows; other columns are not read.

    A conversation passes through one task, but as a stream: sorting spills to disk, and only turns
    whose edit is still open are held, so its length is not bounded by memory.
    """
    ship_package(turns.sparkSession)
    id_type = turns.schema["conv_id"].dataType.simpleString()
    role, text = (F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text"))
    filled = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text)
    trimmed = F.rtrim("text", F.lit(SPACE))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = (
        F.when(trimmed == "", "blank")
        .when(F.col("again"), "duplicate")
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    ordered = (
        filled.repartition("conv_id")
        .withColumn("again", again)
        .select("conv_id", "turn", "role", "text", fault.alias("fault"), "again")
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "again")
        .drop("again")
    )
    columns = f"conv_id {id_type}, {EDIT_COLUMNS}"
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def edits(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, group in groupby(rows_of(batches), key=itemgetter(0)):
            repair = Repair()
            for _, *turn in group:
                for row in repair.take(Turn(*turn)):
                    yield conversation, *row
            for row in repair.end():
                yield conversation, *row

    return ordered.mapInArrow(lambda batches: batches_of(edits(batches), schema), columns)


class Report:
    """Counts, cost and a digest of one conversation, from its edits in order."""

    def __init__(self):
        self.faults: Counter[str | None] = Counter()
        self.first = self.last = self.speaker = None
        self.turns = self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.digest, self.parted = hashlib.sha256(), ""

    def add(
        self, turn: int | None, fault: str | None, edit: str, old_role: str | None, role: str | None, text: str
    ) -> None:
        self.audit.append(edit[0])
        self.faults[fault] += 1
        if turn is not None:
            self.turns += turn != self.last
            self.first, self.last = turn if self.first is None else self.first, turn
        if old_role is not None:
            follows = None if self.speaker is None else self.speaker + old_role[:1]
            self.illegal += follows not in (None, "su", "ua", "au")
            self.speaker = old_role[:1]
        self.cost += {"Keep": 0, "Rerole": REROLE, "Delete": DELETE, "Insert": INSERT}[edit]
        if edit != "Delete":
            self.cost += KEEP_TRUNCATED * (fault == "truncated")
            self.digest.update(f"{self.parted}{role}:{text}".encode("utf-8", "replace"))
            self.parted = "\n"

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        faults = (self.faults[name] for name in ("blank", "duplicate", "truncated"))
        return gaps, *faults, self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def repair_reports(edits: DataFrame) -> DataFrame:
    """One row per conversation of what ``repair_conversations`` returns, read as it comes.

    conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate and
    truncated (turns by first fault), illegal (neighbours who do not follow each other in a repaired
    conversation), cost, audit (initials of the edits in order) and repaired_sha256 (of the
    repaired ``role:text`` lines). Nothing is shuffled, so ``edits`` must not have been reordered.
    """
    id_type = edits.schema["conv_id"].dataType.simpleString()
    columns = f"conv_id {id_type}, {REPORT_COLUMNS}"
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def reports(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, group in groupby(rows_of(batches), key=itemgetter(0)):
            report = Report()
            for _, _, *edit in group:
                report.add(*edit)
            yield conversation, *report.row()

    return edits.mapInArrow(lambda batches: batches_of(reports(batches), schema), columns)
