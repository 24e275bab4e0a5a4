"""Mend the structure of conversations at the least cost, by generalised LR parsing.

A sound conversation is empty, or an optional system turn and then pairs of a user and
an assistant turn. Each row can be kept, given the role of a user or an assistant, or
deleted, and empty turns can be inserted. The parser follows all ways to do so at once:
its stacks branch at every row, and of stacks with equal tops only the one with the
least (cost, audit) goes on, where the audit spells the edits by their initials. So few
stacks are alive at a time, and their number does not grow with the conversation.

Rows are shuffled once, by conversation, and then stream through the parser in order of
turns. A task holds one batch of rows, the stacks and the audit, never a conversation's
texts, so one that has a third of all rows needs no more memory for them than others.

Null turns come first. Null roles and texts count as one space. Rows with the same turn
are ordered by role and text. A repeated row is a duplicate. An empty table gives an
empty result. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = r"\x20\x09-\x0D"
#: Faults of a row, of which the first that applies counts.
BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", "sound"
ABSENT = "absent"

KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
#: Added if a row stays whose text breaks off.
UNFINISHED = 5
ROLES = {"u": "user", "a": "assistant"}
NEIGHBOURS = {"su", "ua", "au"}

#: LR automaton of: conversation = nothing | pairs | s pairs; pairs = u a | pairs u a.
#: States by (state, initial) that is read, by how many states a rule takes off the stack
#: once it is complete, and by the state under its pairs.
SHIFT = {(0, "s"): 1, (0, "u"): 3, (1, "u"): 3, (2, "u"): 5, (4, "u"): 5, (3, "a"): 6, (5, "a"): 7}
COMPLETE = {6: 2, 7: 3}
PAIRS = {0: 2, 1: 4}
ACCEPT = {0, 2, 4}
#: Rows after which the audits of living stacks are set down.
SETTLE = 256

REPAIRS = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string, n_rows long, n_repaired long"
)


class Path(NamedTuple):
    """One living stack. Paths compare by cost and then by audit: ``rank`` orders the
    parts of audits that are set down in ``settled``, ``tail`` is the rest."""

    cost: int
    rank: int
    tail: str
    settled: tuple | None
    stack: tuple[int, ...]
    lines: int
    digest: object


def advance(stack: tuple[int, ...], initial: str) -> tuple[int, ...] | None:
    """The stack after reading a role, or None where the grammar allows it not."""
    state = SHIFT.get((stack[-1], initial))
    if state is None:
        return None
    stack = (*stack, state)
    if state in COMPLETE:
        stack = stack[: -COMPLETE[state]]
        stack = (*stack, PAIRS[stack[-1]])
    return stack


class Repair:
    """The state of one conversation while its rows stream by."""

    def __init__(self):
        self.paths = {0: Path(0, 0, "", None, (0,), 0, sha256())}
        self.insert_turns()
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.illegal = self.turns = self.rows = 0
        self.first = self.last = self.initial = None

    def offer(self, paths: dict, path: Path, cost: int, letter: str, stack: tuple, line: str | None = None) -> bool:
        """Put an edited path in its place among ``paths`` if it is the best with its top."""
        best = paths.get(stack[-1])
        key = (path.cost + cost, path.rank, path.tail + letter)
        if best is not None and best[:3] <= key:
            return False
        digest = path.digest
        if line is not None:
            digest = digest.copy()
            digest.update((("\n" if path.lines else "") + line).encode())
        paths[stack[-1]] = Path(*key, path.settled, stack, path.lines + (line is not None), digest)
        return True

    def insert_turns(self) -> None:
        again = list(self.paths.values())
        while again:
            path = again.pop()
            for initial, role in ROLES.items():
                stack = advance(path.stack, initial)
                if stack and self.offer(self.paths, path, INSERT, "I", stack, f"{role}:"):
                    again.append(self.paths[stack[-1]])

    def settle(self) -> None:
        """Set down the audits so far. Of two, one can begin with the whole other (it
        has more insertions at its end); these keep their rank and differ by their tails."""
        rank, base, group = -1, None, None
        for path in sorted(self.paths.values(), key=lambda p: (p.rank, p.tail)):
            if group != path.rank or not path.tail.startswith(base):
                rank, base, group = rank + 1, path.tail, path.rank
                settled = (path.settled, base)
            self.paths[path.stack[-1]] = path._replace(rank=rank, tail=path.tail[len(base) :], settled=settled)

    def read(self, turn: int | None, role: str, text: str, fault: str) -> None:
        if fault != SOUND:
            self.faults[fault] += 1
        if self.initial is not None and self.initial + role[:1] not in NEIGHBOURS:
            self.illegal += 1
        self.initial = role[:1]
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        before, self.paths = self.paths, {}
        added = UNFINISHED if fault == TRUNCATED else 0
        for path in before.values():
            self.offer(self.paths, path, DELETE, "D", path.stack)
            if fault in (BLANK, DUPLICATE):
                continue
            if stack := advance(path.stack, role[:1]):
                self.offer(self.paths, path, KEEP + added, "K", stack, f"{role}:{text}")
            for initial, name in ROLES.items():
                if stack := advance(path.stack, initial):
                    self.offer(self.paths, path, REROLE + added, "R", stack, f"{name}:{text}")
        self.insert_turns()
        self.rows += 1
        if self.rows % SETTLE == 0:
            self.settle()

    def result(self) -> tuple:
        best = min((p for p in self.paths.values() if p.stack[-1] in ACCEPT), key=lambda p: p[:3])
        parts, settled = [best.tail], best.settled
        while settled:
            settled, part = settled
            parts.append(part)
        gaps = 0 if self.last is None else self.last - self.first + 1 - self.turns
        return (
            gaps,
            *self.faults.values(),
            self.illegal,
            best.cost,
            "".join(reversed(parts)),
            best.digest.hexdigest(),
            self.rows,
            best.lines,
        )


def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repairs of the conversations in a partition whose rows are in order."""
    columns = [c.split() for c in REPAIRS.split(", ")]
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in columns])
    current, repair, done = None, None, []
    for batch in batches:
        for conv, turn, role, text, fault in zip(*(column.to_pylist() for column in batch.columns)):
            if repair is None or conv != current:
                if repair:
                    done.append((current, *repair.result()))
                current, repair = conv, Repair()
            if fault != ABSENT:
                repair.read(turn, role, text, fault)
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
        done = []
    if repair:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (current, *repair.result())))], schema)


def repair_conversations(rows: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The cheapest repair of each conversation in ``rows`` of ``conv_id``, ``turn``,
    ``role`` and ``text``: its edits, cost and faults, and the SHA-256 of the repaired
    turns as lines of ``role:text``. ``ids`` may name conversations (``conv_id``) to report
    even if no row of theirs is left."""
    filled = rows.select("conv_id", F.col("turn").cast("long"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    if ids is not None:
        filled = filled.unionByName(ids.select("conv_id").distinct(), allowMissingColumns=True)
    in_order = F.col("turn").asc_nulls_first()
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy(in_order)
    fault = (
        F.when(F.col("text").isNull(), ABSENT)
        .when(~F.col("text").rlike(f"[^{SPACES}]"), BLANK)
        .when(F.row_number().over(same) > 1, DUPLICATE)
        .when(~F.col("text").rlike(rf"[.!?][{SPACES}]*\z"), TRUNCATED)
        .otherwise(SOUND)
    )
    marked = filled.repartition("conv_id").withColumn("fault", fault)
    ordered = marked.sortWithinPartitions("conv_id", in_order, "role", "text", F.col("fault") == DUPLICATE)
    return ordered.mapInArrow(parsed, REPAIRS)


def repaired_turns(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of repaired conversations: ``conv_id``, ``turn`` (from 0), ``role``, ``text``.

    Each letter of an audit is matched with its row by number. Insertions have no row."""
    number = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    numbered = rows.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    ).select("conv_id", "role", "text", F.row_number().over(number).alias("place"))
    steps = repairs.select("conv_id", F.posexplode(F.split("audit", "")).alias("step", "edit")).where("edit != ''")
    so_far = Window.partitionBy("conv_id").orderBy("step")
    steps = steps.withColumns(
        {
            "place": F.when(F.col("edit") != "I", F.count_if(F.col("edit") != "I").over(so_far).cast("int")),
            "at": F.count_if(F.col("edit") != "D").over(so_far) - 1,
        }
    ).where("edit != 'D'")
    turns = steps.join(numbered, ["conv_id", "place"], "left")
    system = F.max(F.when((F.col("at") == 0) & (F.col("edit") == "K") & F.col("role").startswith("s"), 1).otherwise(0))
    system = system.over(Window.partitionBy("conv_id"))
    expected = F.when((F.col("at") - system) % 2 == 0, "user").otherwise("assistant")
    return turns.select(
        "conv_id",
        F.col("at").alias("turn"),
        F.when(F.col("edit") == "K", F.col("role")).otherwise(expected).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
