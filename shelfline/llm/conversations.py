"""Find faults in the structure of chat transcripts and mend them with the cheapest edits.

A sound conversation is an optional system turn, then user and assistant in
turn, ending with the assistant. Every row becomes a symbol made of its role
and its fault, and equal symbols in a row become one run. What it costs to get
from one state of that pattern to another across a row is a small min-plus
matrix, so a run is crossed in a few steps with cached binary powers of its
matrix. From the costs at the ends of the runs the edits are then unrolled;
blocks of a run that were unrolled before are looked up.

Rows are read as a stream sorted by conversation, so a task holds a few bytes for
each row of one conversation at most, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: ASCII white space, as SQL text.
BLANKS = " \t\n\x0b\x0c\r"
#: What the edits cost. A truncated row that stays costs its own extra.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

BLANK_ROW, DUPLICATE_ROW, TRUNCATED_ROW, SOUND_ROW = range(4)

# States of the pattern: nothing yet, then the role of the last row.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_INITIALS = {_USER: "u", _ASSISTANT: "a"}
ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_ORDERLY = ("su", "ua", "au")

Matrix = tuple[tuple[float, ...], ...]


def _times(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(x + y for x, y in zip(row, column)) for column in zip(*b)) for row in a)


def _apply(a: Matrix, costs: tuple[float, ...]) -> tuple[float, ...]:
    return tuple(min(x + c for x, c in zip(row, costs)) for row in a)


def _insertions() -> Matrix:
    """Costs of getting from state to state by inserted rows alone."""
    once = tuple(tuple(0 if s == t else INSERT if _NEXT[s] == t else inf for t in range(4)) for s in range(4))
    return _times(_times(once, once), once)


_INSERTIONS = _insertions()
#: Costs left after the last row: only nothing at all, or an assistant's row, may stand at the end.
_END = _apply(_INSERTIONS, (0, inf, inf, 0))


def symbol(initial: str, fault: int) -> str:
    """One character for a row's role initial and fault; rows that must go are all alike."""
    if fault in (BLANK_ROW, DUPLICATE_ROW):
        return "-"
    known = initial if initial in ("s", "u", "a") else "o"
    return known.upper() if fault == TRUNCATED_ROW else known


def _row_edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of everything that can be done with a row in a state."""
    edits = [("D", DELETE, state)]
    if symbol != "-":
        extra, role, wanted = TRUNCATED * symbol.isupper(), symbol.lower(), _NEXT[state]
        if role == _INITIALS[wanted]:
            edits.append(("K", extra, wanted))
        elif role == "s" and state == _START:
            edits.append(("K", extra, _SYSTEM))
        edits.append(("R", REROLE + extra, wanted))
    return edits


@cache
def _power(symbol: str, exponent: int) -> Matrix:
    """Costs of crossing 2**exponent rows of a symbol, with insertions before each."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return _times(half, half)
    across = [[inf] * 4 for _ in range(4)]
    for state in range(4):
        for _, cost, after in _row_edits(symbol, state):
            across[state][after] = min(across[state][after], cost)
    return _times(_INSERTIONS, tuple(map(tuple, across)))


def _relative(costs: tuple[float, ...]) -> tuple[float, tuple[float, ...]]:
    low = min(costs)
    return low, tuple(c - low for c in costs)


@lru_cache(100_000)
def _cross(symbol: str, exponent: int, costs: tuple[float, ...]) -> tuple[float, tuple[float, ...]]:
    """Costs before a block of a run from those after it, as the lowest and what the others have above it."""
    return _relative(_apply(_power(symbol, exponent), costs))


@lru_cache(100_000)
def _block(symbol: str, exponent: int, costs: tuple[float, ...]) -> tuple:
    """The arguments, as one object that all equal blocks share."""
    return symbol, exponent, costs


@lru_cache(100_000)
def _unroll(symbol: str, exponent: int, state: int, costs: tuple[float, ...]) -> tuple[str, int]:
    """The edits over a block of a run and the state after it, given the costs after the block."""
    if exponent:
        first, middle = _unroll(symbol, exponent - 1, state, _cross(symbol, exponent - 1, costs)[1])
        second, after = _unroll(symbol, exponent - 1, middle, costs)
        return first + second, after
    before, edits = _apply(_power(symbol, 0), costs), ""
    while True:
        choices = [(edit, after) for edit, cost, after in _row_edits(symbol, state) if cost + costs[after] == before[state]]
        if INSERT + before[_NEXT[state]] == before[state]:
            choices.append(("I", _NEXT[state]))
        edit, state = min(choices)
        edits += edit
        if edit != "I":
            return edits, state


def _blocks(count: int) -> Iterator[int]:
    """Exponents of the powers of two that a run's length is made of."""
    return (k for k in range(count.bit_length()) if count >> k & 1)


class Runs:
    """Equal symbols in a row, collapsed."""

    def __init__(self) -> None:
        self.symbols: list[str] = []
        self.counts: list[int] = []

    def add(self, symbol: str) -> None:
        if self.symbols and self.symbols[-1] == symbol:
            self.counts[-1] += 1
        else:
            self.symbols.append(symbol)
            self.counts.append(1)

    def repair(self) -> tuple[int, str]:
        """Cost and initials of the cheapest edits; of equally cheap ones, those that come first in ASCII."""
        total, costs = _relative(_END)
        after = []
        for symbol, count in zip(reversed(self.symbols), reversed(self.counts)):
            for exponent in _blocks(count):
                after.append(_block(symbol, exponent, costs))
                low, costs = _cross(symbol, exponent, costs)
                total += low
        total, state, edits = total + costs[_START], _START, []
        for symbol, exponent, costs in reversed(after):
            done, state = _unroll(symbol, exponent, state, costs)
            edits.append(done)
        while state not in (_START, _ASSISTANT):
            edits.append("I")
            state = _NEXT[state]
        return int(total), "".join(edits)


def apply_edits(edits: str, rows: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The (role, text) rows of a conversation after its edits."""
    state = _START
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        system = edit == "K" and state == _START and role[:1] == "s"
        state = _SYSTEM if system else _NEXT[state]
        yield (role if edit == "K" else ROLES[state]), text


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_REPORT_COLUMNS = [field.split()[0] for field in REPORT.split(", ")]


class _Checker:
    """Faults of one conversation, from its rows in order."""

    def __init__(self) -> None:
        self.faults, self.illegal, self.turns = [0] * 4, 0, 0
        self.low = self.high = self.last = None
        self.runs = Runs()

    def add(self, turn: int | None, initial: str, fault: int) -> None:
        self.faults[fault] += 1
        self.illegal += self.last is not None and self.last + initial not in _ORDERLY
        self.last = initial
        if turn is not None and turn != self.high:
            self.turns, self.high = self.turns + 1, turn
            self.low = turn if self.low is None else self.low
        self.runs.add(symbol(initial, fault))

    def report(self) -> tuple:
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return gaps, *self.faults[:SOUND_ROW], self.illegal, *self.runs.repair()


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.string() if c == "audit" else pa.int64()) for c in _REPORT_COLUMNS)])
    done: list[tuple] = []
    now, checker = None, None
    for batch in batches:
        for conv, turn, initial, fault in zip(*(column.to_pylist() for column in batch.columns)):
            if checker is None or conv != now:
                if checker:
                    done.append((now, *checker.report()))
                now, checker = conv, _Checker()
            if fault is not None:
                checker.add(turn, initial, fault)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
            done = []
    if checker:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((now, *checker.report()), schema)], schema=schema)


def find_faults(turns: DataFrame) -> DataFrame:
    """Per conversation, its faults and the cheapest edits that mend it (columns of ``REPORT``).

    ``turns`` has conv_id (long), turn (long), role, text and ``present``; a row
    that is not present only says that the conversation exists.
    """
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    digest = F.unhex(F.md5(F.col("text")))
    rows = turns.select("conv_id", "turn", "role", "present", digest.alias("digest"), end.alias("end"))
    # The rows of a conversation are dealt once; both orders below are sorted within its partition.
    rows = rows.repartition("conv_id")
    alike = Window.partitionBy("conv_id", "role", "digest", "present").orderBy("turn")
    fault = (
        F.when(~F.col("present"), None)
        .when(F.col("end") == "", BLANK_ROW)
        .when(F.row_number().over(alike) > 1, DUPLICATE_ROW)
        .when(~F.col("end").isin(*".!?"), TRUNCATED_ROW)
        .otherwise(SOUND_ROW)
    )
    checked = rows.withColumn("fault", fault).sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "digest")
    return checked.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault").mapInArrow(_check, f"conv_id long, {REPORT}")


def _mended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest every conversation's repaired rows; the row with its report comes before its turns."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            names = batch.schema.names
            reports = batch.select(["conv_id", *_REPORT_COLUMNS])
            for k, (audit, role, text) in enumerate(zip(*(batch.column(names.index(c)).to_pylist() for c in ("audit", "role", "text")))):
                yield (None if audit is None else reports.slice(k, 1)), audit, role, text

    def flush(done: list[tuple[pa.RecordBatch, str]]) -> pa.RecordBatch:
        table = pa.Table.from_batches([report for report, _ in done]).append_column("repaired_sha256", pa.array([d for _, d in done], pa.string()))
        return table.combine_chunks().to_batches()[0]

    stream, done = rows(), []
    for report, audit, _, _ in stream:
        if report is None:
            continue
        digest, between = hashlib.sha256(), ""
        for role, text in apply_edits(audit, ((role, text) for _, _, role, text in stream)):
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        done.append((report, digest.hexdigest()))
        if len(done) >= 10_000:
            yield flush(done)
            done = []
    if done:
        yield flush(done)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and a digest of the repaired rows.

    ``turns`` has conv_id (long), turn (long), role and text, and may have a
    boolean ``present``: rows where it is false are no turns and only make their
    conversation appear. Null roles and texts read as one space; neither that nor
    an empty role may stay. Rows are taken
    by turn, those without one first; rows of one turn by role, then by the MD5
    of their text. A row's first fault counts: *blank* (only white space),
    *duplicate* (an earlier row has its role and text) or *truncated* (does not
    end in ``. ! ?``). Blank and duplicate rows are always deleted.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles do
    not follow each other. ``audit`` has a letter per edit: Keep, Rerole, Delete
    or Insert (an empty row). ``repaired_sha256`` digests the repaired rows as
    ``role:text`` lines. A conversation without turns has zeros, no edits and the
    digest of an empty text; conversations without an id count as one. Other
    columns are not read.

    A digest of a whole conversation is made in order, so one task reads all its
    texts, as a stream.
    """
    present = F.col("present") if "present" in turns.columns else F.lit(True)
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")), present.alias("present"))
    reports = find_faults(filled)
    texts = filled.where("present").select("conv_id", "turn", "role", "text", F.md5("text").alias("digest"))
    both = reports.unionByName(texts, allowMissingColumns=True)
    # Reports, the only rows with an audit, sort before the turns of their conversation.
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), F.asc_nulls_first("turn"), "role", "digest")
    return ordered.drop("turn", "digest").mapInArrow(_mended, f"conv_id long, {REPORT}, repaired_sha256 string")
