"""Cheapest repair of conversations whose turns are damaged.

A conversation is sound if it is empty or goes system (at most once, first),
then user and assistant in turn, ending with the assistant. Edits make it so:
keep a row (free), give it the role that is due (3), delete it (4) or insert an
empty turn (3). Rows without text and repeated rows must go; a truncated row
that stays costs 3 more.

The search is depth-first with an explicit stack. A path is given up if it
cannot beat the best complete repair, given the least that the remaining rows
cost, or if a cheaper path has reached the same row in the same state.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

# What may come next: anything, a user after the system turn, an assistant,
# or a user after a complete exchange.
START, SYSTEM, USER, DONE = range(4)
_DUE = {START: "u", SYSTEM: "u", USER: "a", DONE: "u"}
_AFTER = {"s": SYSTEM, "u": USER, "a": DONE}
_NAMES = {"u": "user", "a": "assistant"}
_LEGAL = {"su", "ua", "au"}

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

# Kinds of rows: initial of the role ("o" for any other role), upper case if
# truncated, "x" if the row must go. The least that each costs:
_LEAST = {"s": 0, "u": 0, "a": 0, "o": REROLE, "S": TRUNCATED, "U": TRUNCATED, "A": TRUNCATED, "O": DELETE, "x": DELETE}

# Conversations are solved in segments of this many rows, since the search may
# double with every row. Two inserts and one deletion lead from any state to
# the options of any other, so a path that is dearer than another by more than
# that is never part of the best repair.
SEGMENT_ROWS = 12
OUTPUT_ROWS = 1000
SLACK = 2 * INSERT + DELETE

SPACES = " \t\n\x0b\x0c\r"

Path = tuple[int, int, str]


@lru_cache(maxsize=1 << 16)
def cheapest_paths(kinds: str, starts: tuple[Path, ...] = ((START, 0, ""),), last: bool = True) -> tuple[Path, ...]:
    """Best (state, cost, audit) after rows of these ``kinds``.

    ``audit`` holds the initials of the edits (K, R, D, I); of equally cheap
    ones the least in ASCII order wins. With ``last`` the one path that makes
    the conversation sound is returned, else the best path to every state
    from which the best repair may go on.
    """
    rest = [0]
    for kind in reversed(kinds):
        rest.append(rest[-1] + _LEAST[kind])
    rest.reverse()
    slack = 0 if last else SLACK
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack: list[tuple[int, int, int, str]] = []

    def offer(row: int, state: int, cost: int, audit: str) -> None:
        known = reached.get((row, state))
        if known is None or (cost, audit) < known:
            reached[row, state] = cost, audit
            stack.append((row, state, cost, audit))

    for state, cost, audit in starts:
        offer(0, state, cost, audit)
    while stack:
        row, state, cost, audit = stack.pop()
        if reached[row, state] != (cost, audit):
            continue
        if best is not None:
            least = cost + rest[row]
            if least > best[0] + slack or (last and least == best[0] and audit > best[1][:len(audit)]):
                continue
        if row == len(kinds) and (not last or state in (START, DONE)):
            best = min(best or (cost, audit), (cost, audit))
        due = _DUE[state]
        if row < len(kinds):
            kind = kinds[row]
            offer(row + 1, state, cost + DELETE, audit + "D")
            offer(row, _AFTER[due], cost + INSERT, audit + "I")
            if kind != "x":
                role, extra = kind.lower(), TRUNCATED if kind.isupper() else 0
                if role == due or (role == "s" and state == START):
                    offer(row + 1, _AFTER[role], cost + extra, audit + "K")
                if role != due:
                    offer(row + 1, _AFTER[due], cost + REROLE + extra, audit + "R")
        else:
            offer(row, _AFTER[due], cost + INSERT, audit + "I")
    ends = [(state, *reached[len(kinds), state]) for state in range(4) if (len(kinds), state) in reached]
    if last:
        return min((e for e in ends if e[0] in (START, DONE)), key=lambda e: e[1:]),
    return tuple(e for e in ends if e[1] <= best[0] + SLACK)


class _Conversation:
    """Faults, edits and repaired turns of one conversation, row by row."""

    def __init__(self) -> None:
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.turns = 0
        self.first = self.final = self.initial = None
        self.paths: tuple[Path, ...] = ((START, 0, ""),)
        self.pending: list[tuple[str, str]] = []
        self.state, self.cost, self.audit, self.places = START, 0, [], 0
        self.digest = hashlib.sha256()

    def _kind(self, turn: int | None, role: str, text: str, repeated: bool) -> str:
        if turn is not None and turn != self.final:
            self.first = turn if self.first is None else self.first
            self.final, self.turns = turn, self.turns + 1
        initial = role[:1]
        if self.initial is not None and self.initial + initial not in _LEGAL:
            self.faults["illegal"] += 1
        self.initial = initial
        words = text.rstrip(SPACES)
        fault = "blank" if not words else "duplicate" if repeated else "truncated" if words[-1] not in ".!?" else None
        if fault:
            self.faults[fault] += 1
        kind = initial if initial in _AFTER else "o"
        return kind.upper() if fault == "truncated" else "x" if fault else kind

    def add(self, rows: list[tuple], last: bool) -> list[tuple[int, str, str]]:
        """Take in the next rows; returns the repaired turns that are settled."""
        kinds = "".join(self._kind(*row) for row in rows)
        self.pending += [(role, text) for _, role, text, _ in rows]
        self.paths = cheapest_paths(kinds, self.paths, last)
        settled = os.path.commonprefix([audit for _, _, audit in self.paths])
        base = min(cost for _, cost, _ in self.paths)
        self.cost += base
        self.paths = tuple((state, cost - base, audit[len(settled):]) for state, cost, audit in self.paths)
        self.audit.append(settled)
        out, used = [], 0
        for edit in settled:
            role, text = ("", "") if edit == "I" else self.pending[used]
            used += edit != "I"
            if edit == "D":
                continue
            if edit != "K":
                role = _NAMES[_DUE[self.state]]
            self.state = _AFTER[role[0]]
            self.digest.update(f"{chr(10) if self.places else ''}{role}:{text}".encode())
            out.append((self.places, role, text))
            self.places += 1
        del self.pending[:used]
        return out

    def summary(self) -> dict:
        gaps = self.final - self.first + 1 - self.turns if self.turns else 0
        return {"gaps": gaps, **self.faults, "cost": self.cost, "audit": "".join(self.audit),
                "repaired_sha256": self.digest.hexdigest()}


_SUMMARY = ("struct<gaps: long, blank: long, duplicate: long, truncated: long, illegal: long, cost: long, "
            "audit: string, repaired_sha256: string>")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _repair(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    out: list[tuple] = []
    for conversation, rows in groupby(_rows(batches), key=lambda row: row[0]):
        state, last = _Conversation(), False
        while not last:
            segment = [row[1:] for row in islice(rows, SEGMENT_ROWS)]
            last = len(segment) < SEGMENT_ROWS
            out += [(conversation, *turn, None) for turn in state.add(segment, last)]
            if last:
                out.append((conversation, None, None, None, state.summary()))
            if len(out) >= OUTPUT_ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair every conversation of ``turns`` (conv_id, turn, role, text).

    Returns the repaired turns (``conv_id``, ``place`` from 0, ``role``,
    ``text``) and, with these three null, one row per conversation with its
    ``summary``: missing turn numbers, faults found, cost and initials of the
    edits, and a hash of the repaired ``role:text`` lines.

    Rows go by turn, null turns first; rows of one turn by role and text. A
    null role or text counts as one space. Conversations without rows are not
    in the result, and other columns are ignored. One task reads a
    conversation in order, since its hash has to be, but holds only a segment
    of it and the rows on which the cheapest paths still differ.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = (rows.withColumn("repeated", F.row_number().over(earlier) > 1)
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "repeated"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, place long, role string, text string, summary {_SUMMARY}"
    arrow = turns.sparkSession.createDataFrame([], schema).toArrow().schema
    return rows.mapInArrow(lambda batches: _repair(batches, arrow), schema)
