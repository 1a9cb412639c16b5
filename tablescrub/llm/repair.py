"""Repairing conversations whose turns are missing, empty, repeated or cut off.

A sound conversation is an optional system message and then pairs of a user and
an assistant message, or nothing at all. The cheapest edits that make it so are
found over *runs*: messages in a row that have the same role and fault cost the
same to pass, so a whole run is one power of one small min-plus matrix, built
from cached powers of two. From the costs that remain after each run, the edits
of its messages are then unrolled.

Only roles and faults go into that search. The edits found for a conversation
travel ahead of its messages in a second sort, so texts stream through a task
and a conversation with very many messages needs no more memory than its edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")

# What each edit costs; a cut-off message that stays costs one more.
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"

# What has been written so far: nothing, a system message, or one of a pair.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEVER = float("inf")
_AFTER_WRITTEN = (_USER, _USER, _ASSISTANT, _USER)  # a message made up to fit is the one that comes next
_LAWFUL = {("s", _START): _SYSTEM, ("u", _START): _USER, ("u", _SYSTEM): _USER, ("u", _ASSISTANT): _USER, ("a", _USER): _ASSISTANT}
_LAWFUL_PAIRS = {"su", "ua", "au"}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_AT_END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)

Matrix = tuple[tuple[float, ...], ...]


def _choices(role: str, fault: str, state: int) -> dict[str, tuple[float, int]]:
    """Edits of one message that are possible in a state: their cost and the next state."""
    found = {DELETE: (COSTS[DELETE], state)}
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST * (fault == TRUNCATED)
        found[REROLE] = (COSTS[REROLE] + extra, _AFTER_WRITTEN[state])
        if (role, state) in _LAWFUL:
            found[KEEP] = (COSTS[KEEP] + extra, _LAWFUL[role, state])
    return found


def _times(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(x + row[j] for x, row in zip(line, b)) for j in range(4)) for line in a)


@lru_cache(maxsize=None)
def _power(role: str, fault: str, exponent: int) -> Matrix:
    """Least costs from state to state over ``2 ** exponent`` messages of a kind."""
    if exponent:
        half = _power(role, fault, exponent - 1)
        return _times(half, half)
    one = [[_NEVER] * 4 for _ in range(4)]
    for state in range(4):
        paid, now = 0, state
        for _ in range(4):  # messages inserted before this one
            for cost, after in _choices(role, fault, now).values():
                one[state][after] = min(one[state][after], paid + cost)
            paid, now = paid + COSTS[INSERT], _AFTER_WRITTEN[now]
    return tuple(map(tuple, one))


def _before(kind: tuple[str, str], length: int, after: tuple[float, ...]) -> tuple[float, ...]:
    """Least costs to the end before a run, given those after it."""
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            after = tuple(min(x + y for x, y in zip(line, after)) for line in _power(*kind, exponent))
    return after


@lru_cache(maxsize=1 << 16)
def _edit(kind: tuple[str, str], after: tuple[float, ...], state: int) -> tuple[str, int]:
    """The edits that pass one message: of the cheapest, the first in ASCII order."""
    before, edits = _before(kind, 1, after), ""
    while True:
        best = {e: (cost + after[to], to) for e, (cost, to) in _choices(*kind, state).items()}
        inserted = _AFTER_WRITTEN[state]
        best[INSERT] = (COSTS[INSERT] + before[inserted], inserted)
        edit = min(e for e, (cost, _) in best.items() if cost == before[state])
        edits, state = edits + edit, best[edit][1]
        if edit != INSERT:
            return edits, state


def _unroll(kind: tuple[str, str], length: int, after: tuple[float, ...], state: int, out: list[str]) -> int:
    """Append the edits of a run, by halves, so that only a few costs are held."""
    if length == 1:
        least = min(after)
        edits, state = _edit(kind, tuple(x - least for x in after), state)
        out.append(edits)
        return state
    first = 1 << ((length - 1).bit_length() - 1)
    state = _unroll(kind, first, _before(kind, length - first, after), state, out)
    return _unroll(kind, length - first, after, state, out)


def cheapest_edits(runs: list[tuple[str, str, int]]) -> str:
    """The edits that repair a conversation given as runs of
    ``(role initial, fault, messages)``."""
    afters = [_AT_END]
    for role, fault, length in reversed(runs):
        afters.append(_before((role, fault), length, afters[-1]))
    state, out = _START, []
    for (role, fault, length), after in zip(runs, reversed(afters[:-1])):
        state = _unroll((role, fault), length, after, state, out)
    return "".join(out) + INSERT * (_AT_END[state] // COSTS[INSERT])


def _streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, 1000).columns))


def _batched(rows: Iterator[tuple], schema: pa.Schema, size: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += size(row)
        if len(held) == 1000 or chars > 1 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


_PLAN = pa.schema({"conv_id": pa.string(), "edits": pa.string(), "faults": pa.string()})
_EDITED = pa.schema([(c, pa.int64() if c == "turn" else pa.string()) for c in ("conv_id", "edit", "fault", "turn", "old_role", "role", "text")])


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def plans() -> Iterator[tuple]:
        for conv_id, messages in groupby(_streamed(batches), itemgetter(0)):
            runs, faults, last = [], [], None
            for _, initial, fault, again, *digest in messages:
                if fault != BLANK and (again or digest == last):
                    fault = DUPLICATE
                last = digest
                faults.append(fault)
                # Messages that must go cost the same whatever their role.
                kind = ("", BLANK) if fault in (BLANK, DUPLICATE) else (initial, fault)
                if runs and runs[-1][:2] == kind:
                    runs[-1] = (*kind, runs[-1][2] + 1)
                else:
                    runs.append((*kind, 1))
            yield conv_id, cheapest_edits(runs), "".join(faults)

    yield from _batched(plans(), _PLAN, lambda row: 2 * len(row[1]))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def edited() -> Iterator[tuple]:
        for conv_id, rows in groupby(_streamed(batches), itemgetter(0)):
            _, _, _, _, edits, faults = next(rows)
            state, at = _START, 0

            def inserted() -> Iterator[tuple]:
                nonlocal state, at
                while edits[at : at + 1] == INSERT:
                    state, at = _AFTER_WRITTEN[state], at + 1
                    yield conv_id, INSERT, None, None, None, _ROLES[state], ""

            for fault, (_, turn, role, text, _, _) in zip(faults, rows):
                yield from inserted()
                edit, old_role, at = edits[at], role, at + 1
                if edit == KEEP:
                    state = _LAWFUL[role[0], state]
                elif edit == REROLE:
                    state = _AFTER_WRITTEN[state]
                    role = _ROLES[state]
                yield conv_id, edit, fault, turn, old_role, role, text
            yield from inserted()

    yield from _batched(edited(), _EDITED, lambda row: len(row[-1]))


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def summaries() -> Iterator[tuple]:
        for conv_id, rows in groupby(_streamed(batches), itemgetter(0)):
            audit, faults = [], dict.fromkeys((BLANK, DUPLICATE, TRUNCATED, SOUND), 0)
            first = last = before = None
            turns = illegal = cost = 0
            repaired, joint = hashlib.sha256(), ""
            for _, edit, fault, turn, old_role, role, text in rows:
                audit.append(edit)
                cost += COSTS[edit]
                if edit != INSERT:
                    faults[fault] += 1
                    cost += TRUNCATED_COST * (fault == TRUNCATED and edit != DELETE)
                    if turn is not None and turn != last:
                        first, last, turns = turn if first is None else first, turn, turns + 1
                    illegal += before is not None and before + old_role[:1] not in _LAWFUL_PAIRS
                    before = old_role[:1]
                if edit != DELETE:
                    repaired.update(f"{joint}{role}:{text}".encode("utf-8", "surrogatepass"))
                    joint = "\n"
            gaps = last - first + 1 - turns if turns else 0
            yield conv_id, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, cost, "".join(audit), repaired.hexdigest()

    yield from _batched(summaries(), _SUMMARY, lambda row: len(row[-2]))


_SUMMARY = pa.schema(
    [("conv_id", pa.string())]
    + [(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in schema)


def _own_id(df: DataFrame, like: DataFrame) -> DataFrame:
    """Conversation ids travel as text; give them their own type back."""
    return df.withColumn("conv_id", F.col("conv_id").cast(like.schema["conv_id"].dataType))


def repair_conversations(df: DataFrame) -> DataFrame:
    """``(conv_id, edit, fault, turn, old_role, role, text)``: the cheapest edits
    of each conversation in order, one row each, within one partition.

    ``edit`` is ``K`` (keep), ``R`` (give another role), ``D`` (delete) or ``I``
    (insert an empty message); leave out ``D`` to get the repaired conversation.
    ``fault`` is a message's first fault: ``b`` blank, ``d`` the same role and
    text as an earlier one, ``t`` ending without ``. ! ?``, or ``-``. Blank and
    duplicate messages are always deleted. Of equally cheap edits, those first
    in ASCII order are made.

    Messages are taken by turn, those without one first; equal turns by role,
    then by a hash of their text. A null role or text counts as one space, and
    rows without an id are one conversation. Other columns are ignored.
    """
    blank = F.lit(" ")
    rows = df.select(
        F.col("conv_id").cast("string").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", blank).alias("role"),
        F.coalesce("text", blank).alias("text"),
    )

    def digest(seed: int) -> Column:
        return F.xxhash64(F.lit(seed), "conv_id", F.col("conv_id").isNull(), "role", "text")

    filled = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(filled == "", BLANK).when(F.right(filled, F.lit(1)).isin(*SENTENCE_ENDS), SOUND).otherwise(TRUNCATED)
    marks = rows.select(
        "conv_id", "turn", "role", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"), digest(0).alias("h0"), digest(1).alias("h1")
    )
    when = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    repeated = marks.groupBy("h0", "h1").agg(F.min(when).alias("first"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    known = marks.join(repeated, ["h0", "h1"], "left").withColumn("again", F.coalesce(when > F.col("first"), F.lit(False)))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "h0", "h1"]
    in_order = known.repartition("conv_id").sortWithinPartitions(*order)
    plans = in_order.select("conv_id", "initial", "fault", "again", "h0", "h1").mapInArrow(_plan, _ddl(_PLAN))
    none = F.lit(None).cast("string")
    messages = rows.select("*", none.alias("edits"), none.alias("faults"), digest(0).alias("h0"), digest(1).alias("h1"), F.lit(1).alias("after"))
    ahead = plans.withColumn("after", F.lit(0))
    together = messages.unionByName(ahead, allowMissingColumns=True).repartition("conv_id")
    ordered = together.sortWithinPartitions(order[0], "after", *order[1:]).select("conv_id", "turn", "role", "text", "edits", "faults")
    return _own_id(ordered.mapInArrow(_apply, _ddl(_EDITED)), df)


def summarise_repairs(edited: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`: missing turn
    numbers (``gaps``), faults, neighbouring roles that may not follow each
    other (``illegal``), the edits' cost and initials (``audit``), and the
    SHA-256 of the repaired ``role:text`` lines."""
    rows = edited.select(F.col("conv_id").cast("string").alias("conv_id"), *[f.name for f in _EDITED][1:])
    return _own_id(rows.mapInArrow(_summarise, _ddl(_SUMMARY)), edited)
