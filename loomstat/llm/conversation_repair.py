"""Repair of conversations whose turns are missing, doubled, cut off or out of order.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn. A
search over edits finds the cheapest way to make each conversation sound. It goes depth first in
alphabetical order of the edits' initials, so of several equally cheap ways it meets the first in
that order before the others, and needs no more than a smaller cost to replace what it has found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstat.llm.batches import sliced, type_of

WHITE = " \t\n\v\f\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
#: What each edit costs; a truncated turn that stays costs TRUNCATED more.
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED = 5
ROLES = {"u": "user", "a": "assistant"}

#: What may follow, by the role's initial: at the start, after a system, user and assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The turn that an inserted or renamed one becomes there.
WANTED = ("u", "u", "a", "u")
MAY_END = (START, ASSISTANT)


class Turn(NamedTuple):
    role: str
    text: str
    #: The first that applies: ``blank``, ``duplicate``, ``truncated``, or an empty string.
    fault: str

    @property
    def surplus(self) -> int:
        return TRUNCATED if self.fault == "truncated" else 0


def judged(turns: Iterable[tuple[str, str]]) -> list[Turn]:
    """The turns of a conversation with their faults."""
    seen: set[tuple[str, str]] = set()
    found = []
    for role, text in turns:
        end = text.rstrip(WHITE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"
        seen.add((role, text))
        found.append(Turn(role, text, fault))
    return found


def edits(turn: Turn | None, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Every edit at one place, in alphabetical order: initial, cost, turns used up, next state."""
    wanted = FOLLOWS[state][WANTED[state]]
    if turn:
        yield DELETE, COSTS[DELETE], 1, state
    yield INSERT, COSTS[INSERT], 0, wanted
    if turn and turn.fault not in ("blank", "duplicate"):
        if turn.role[:1] in FOLLOWS[state]:
            yield KEEP, COSTS[KEEP] + turn.surplus, 1, FOLLOWS[state][turn.role[:1]]
        yield REROLE, COSTS[REROLE] + turn.surplus, 1, wanted


def suffix_bounds(turns: list[Turn]) -> list[int]:
    """What the turns from each place on cost at least, whatever stands before them."""
    after = [0 if state in MAY_END else COSTS[INSERT] * (1 if state == USER else 2) for state in range(4)]
    bounds = [min(after)]
    for turn in reversed(turns):
        used = [min(cost + after[then] for _, cost, step, then in edits(turn, state) if step) for state in range(4)]
        # one or two turns may be inserted before this one
        for _ in range(2):
            used = [min(used[state], COSTS[INSERT] + used[FOLLOWS[state][WANTED[state]]]) for state in range(4)]
        after = used
        bounds.append(min(after))
    return bounds[::-1]


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits that make a conversation sound, the first in
    alphabetical order if there are several.

    Any two states are one inserted turn apart. So the best cost lies within one insertion of the
    first bound, and each place and state is searched a few times at most: the work follows the
    number of turns.
    """
    bounds = suffix_bounds(turns)
    best, best_path = bounds[0] + COSTS[INSERT] + 1, None
    reached = [float("inf")] * (4 * (len(turns) + 1))  # the least cost by place and state
    stack: list[tuple[int, int, int, tuple | None]] = [(0, START, 0, None)]
    while stack:
        at, state, cost, path = stack.pop()
        if cost + bounds[at] >= best or cost >= reached[4 * at + state]:
            continue
        reached[4 * at + state] = cost
        if at == len(turns) and state in MAY_END:
            best, best_path = cost, path
            continue
        turn = turns[at] if at < len(turns) else None
        stack += [(at + step, then, cost + more, (path, initial)) for initial, more, step, then in edits(turn, state)][::-1]
    initials = []
    while best_path:
        best_path, initial = best_path
        initials.append(initial)
    return best, "".join(reversed(initials))


def edited(turns: list[Turn], audit: str) -> list[tuple[str, str]]:
    """Roles and texts after the edits."""
    state, at, done = START, 0, []
    for initial in audit:
        turn = None if initial == INSERT else turns[at]
        at += turn is not None
        if initial != DELETE:
            role = turn.role if initial == KEEP else ROLES[WANTED[state]]
            done.append((role, turn.text if turn else ""))
            state = FOLLOWS[state][role[0]]
    return done


def conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, list[list]]]:
    """Each id with its rows (there, turn, role, text), from rows sorted by id."""
    current, rows = None, []
    for batch in sliced(batches):
        for identity, *row in zip(batch.column(0), *(column.to_pylist() for column in batch.columns[1:])):
            if rows and identity != current:
                yield current, rows
                rows = []
            current = identity
            rows.append(row)
    if rows:
        yield current, rows


def repaired(rows: list[list]) -> tuple[list, list[tuple[str, str]]]:
    """The columns between id and turns of one conversation, and the turns after its repair."""
    rows = [row for row in rows if row[0]]
    numbers = {turn for _, turn, _, _ in rows if turn is not None}
    turns = judged((role or "", text or "") for _, _, role, text in rows)
    faults = [turn.fault for turn in turns]
    illegal = sum(a.role[:1] + b.role[:1] not in ("su", "ua", "au") for a, b in pairwise(turns))
    cost, audit = cheapest_edits(turns)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return [gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit], edited(turns, audit)


def repair_conversations(
    turns: DataFrame, there: Column | None = None, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair, and its turns after that.

    Columns: the id; ``gaps`` (turn numbers missing between the first and the last), ``blank``,
    ``duplicate``, ``truncated`` (turns by their first fault), ``illegal`` (neighbours that cannot
    follow each other), ``cost``, ``audit`` (initials of the edits Delete, Insert, Keep and Rerole,
    in order) and ``turns``, an array of role and text.

    Rows are taken by turn number, nulls first, then by role and text. A null role or text is empty,
    and rows without an id are one conversation. Rows for which ``there`` is not true take no part,
    but their conversation keeps its row. A conversation is put together in one task, as its repaired
    form is one row.
    """
    there = F.lit(True) if there is None else F.coalesce(there, F.lit(False))
    rows = turns.select(
        F.col(id_column).alias("id"), there.alias("there"), F.col(turn_column).alias("turn"), F.col(role_column).alias("role"), F.when(there, F.col(text_column)).alias("text")
    )
    kind = type_of(rows, "id")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, columns, done, size = [], [], [], 0

        def result() -> pa.RecordBatch:
            flat = [turn for turns in done for turn in turns]
            texts = pa.StructArray.from_arrays([pa.array([turn[i] for turn in flat], pa.string()) for i in (0, 1)], ["role", "text"])
            offsets = pa.array(np.cumsum([0, *map(len, done)]), pa.int32())
            *numbers, audits = zip(*columns)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids), *(pa.array(number, pa.int64()) for number in numbers), pa.array(audits, pa.string()), pa.ListArray.from_arrays(offsets, texts)],
                ["id", *counts, "audit", "turns"],
            )

        for identity, found in conversations(batches):
            facts, sound = repaired(found)
            ids.append(identity)
            columns.append(facts)
            done.append(sound)
            size += sum(len(text) for _, text in sound)
            if size > 8 << 20 or len(ids) >= 10_000:
                yield result()
                ids, columns, done, size = [], [], [], 0
        if ids:
            yield result()

    by_turn = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    schema = f"id {kind}, {', '.join(f'{name} long' for name in counts)}, audit string, turns array<struct<role: string, text: string>>"
    return by_turn.mapInArrow(repair, schema).withColumnRenamed("id", id_column)
