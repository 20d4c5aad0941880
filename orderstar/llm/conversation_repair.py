"""Cheapest repair of conversations whose turns do not alternate as they should.

A sound conversation is empty, or an optional system turn and then one or more
pairs of user and assistant turns.  Turns can be kept (K), given the role that
is due (R), deleted (D), and empty turns inserted (I).  Blank and repeated turns
must go; a turn cut off before its last sentence ends costs more to keep.

What a rest of a conversation still costs depends only on whose turn it is, so a
vector of four costs describes it, and up to a common offset few such vectors
exist.  Tables hold, for every vector and every block of a fixed number of turns,
the vector before the block.  Conversations are read backward block by block
through these tables; then each block is expanded backward from the vector behind
it, and edits are chosen forward, the first in the alphabet among equally cheap
ones.

Conversations are streamed in order, at a few bytes a turn, so one of any length
fits into a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

BLOCK = 4
NO_TURN = -(1 << 63)
SPACES = " \t\n\r\x0b\x0c"
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
# Role classes: system, user, assistant, any other.  States: nothing yet, then after a turn of these roles.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
EMPTY, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
DUE = {EMPTY: AFTER_USER, AFTER_SYSTEM: AFTER_USER, AFTER_USER: AFTER_ASSISTANT, AFTER_ASSISTANT: AFTER_USER}
KEPT = {(EMPTY, SYSTEM): AFTER_SYSTEM, **{(s, USER): AFTER_USER for s in (EMPTY, AFTER_SYSTEM, AFTER_ASSISTANT)},
        (AFTER_USER, ASSISTANT): AFTER_ASSISTANT}
DELETE_COST, INSERT_COST, REROLE_COST, CUT_COST = 3, 2, 2, 1
# A turn is its role, plus 4 when cut off; one that must go and the filling of the last block have symbols of their own.
GONE, FILL, SYMBOLS = 8, 9, 10
AT_END = (0, 4, 2, 0)


def _edits(state: int, symbol: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: edit, cost and next state, in alphabetical order."""
    cut = CUT_COST * (symbol >= 4)
    found = [("D", DELETE_COST, state)]
    if symbol != GONE and (state, symbol % 4) in KEPT:
        found.append(("K", cut, KEPT[state, symbol % 4]))
    if symbol != GONE:
        found.append(("R", REROLE_COST + cut, DUE[state]))
    return found


def _before(after: tuple, symbol: int) -> tuple:
    """Cost of the rest from each state before a turn, given the costs behind it."""
    if symbol == FILL:
        return after
    costs = [min(cost + after[to] for _, cost, to in _edits(s, symbol)) for s in range(4)]
    for _ in range(3):
        costs = [min(costs[s], INSERT_COST + costs[DUE[s]]) for s in range(4)]
    return tuple(costs)


def _choice(state: int, after: tuple, symbol: int) -> tuple[str, int]:
    """The first edits in the alphabet that are cheapest from ``state``, and the state they lead to."""
    costs, text = _before(after, symbol), ""
    while symbol != FILL:
        edits = [*_edits(state, symbol), ("I", INSERT_COST, DUE[state])]
        edit, to = min((e, to) for e, cost, to in edits if cost + (costs if e == "I" else after)[to] == costs[state])
        text, state = text + edit, to
        if edit != "I":
            break
    return text, state


@cache
def _tables() -> tuple[list[tuple], np.ndarray, np.ndarray, np.ndarray, dict]:
    """All cost vectors; the vector before a block and its offset; the vector before one turn; the edits of a turn."""
    vectors, steps = [AT_END], []
    for vector in vectors:
        for symbol in range(SYMBOLS):
            costs = _before(vector, symbol)
            plain = tuple(c - min(costs) for c in costs)
            if plain not in vectors:
                vectors.append(plain)
            steps.append((vectors.index(plain), min(costs)))
    one, more = np.array(steps).reshape(len(vectors), SYMBOLS, 2).transpose(2, 0, 1)
    to, cost = one, more
    for _ in range(BLOCK - 1):
        # The last turn of a block is its highest digit and comes first, backward.
        to, cost = to[one].reshape(len(vectors), -1), (more[:, :, None] + cost[one]).reshape(len(vectors), -1)
    edits = {(s, v, symbol): _choice(s, vector, symbol) for v, vector in enumerate(vectors) for s in range(4) for symbol in range(SYMBOLS)}
    return vectors, to, cost, one, edits


def cheapest_edits(symbols: np.ndarray) -> tuple[int, str]:
    """Cost and edits of the cheapest repair, the first in the alphabet among equals."""
    vectors, to, cost, one, edits = _tables()
    blocks = np.r_[symbols, np.full(-len(symbols) % BLOCK, FILL, np.int64)].astype(np.int64).reshape(-1, BLOCK)
    behind, vector, total = [], 0, 0
    for code in (blocks @ SYMBOLS ** np.arange(BLOCK))[::-1].tolist():
        behind.append(vector)
        total += int(cost[vector, code])
        vector = int(to[vector, code])
    total += vectors[vector][EMPTY]
    text, state = [], EMPTY
    for block, vector in zip(blocks.tolist(), reversed(behind), strict=True):
        after = [vector]
        for symbol in block[:0:-1]:
            after.append(int(one[after[-1], symbol]))
        for symbol, vector in zip(block, reversed(after), strict=True):
            edit, state = edits[state, vector, symbol]
            text.append(edit)
    return total, "".join(text) + "I" * (AT_END[state] // INSERT_COST)


def _faults(turns: DataFrame) -> DataFrame:
    """Role class and first fault of every turn, each conversation's turns together and in order."""
    end = F.rtrim("text", F.lit(SPACES))
    role = F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.substring("role", 1, 1)), F.lit(0)) - 1
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (F.when(F.coalesce(F.length(end), F.lit(0)) == 0, BLANK).when(F.col("seen"), DUPLICATE)
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(0))
    # One shuffle by conversation serves the window, too.
    return (turns.repartition("conv_id").withColumn("seen", seen).sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", F.coalesce("turn", F.lit(NO_TURN)).alias("turn"),
                    F.when(role < 0, OTHER).otherwise(role).cast("byte").alias("role"), fault.cast("byte").alias("fault")))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Id, turn numbers, roles and faults of one conversation after another."""
    now, held = None, []
    for batch in batches:
        if not len(batch):
            continue
        ids, *columns = (batch[c].to_numpy(zero_copy_only=False) for c in ("conv_id", "turn", "role", "fault"))
        cuts = np.flatnonzero(ids[1:] != ids[:-1]) + 1
        for first, *part in zip(np.r_[0, cuts], *(np.split(c, cuts) for c in columns), strict=True):
            if held and ids[first] != now:
                yield now, *(np.concatenate(c) for c in zip(*held, strict=True))
                held = []
            now = int(ids[first])
            held.append(part)
    if held:
        yield now, *(np.concatenate(c) for c in zip(*held, strict=True))


PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation in ``turns`` (conv_id, turn, role, text).

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not
    follow each other; ``blank``, ``duplicate`` and ``truncated`` count turns by
    their first fault.  ``audit`` has one letter an edit.  Turns without a number
    come first; equal numbers are ordered by role, then text.  A null text is
    blank, and a null or unknown role can only be replaced or deleted.
    """
    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rows = [c.split()[0] for c in PLAN.split(", ")], []
        for conv, turn, role, fault in _conversations(batches):
            known = turn[turn != NO_TURN]
            gaps = int(known[-1] - known[0]) + 1 - len(np.unique(known)) if len(known) else 0
            pairs = role[:-1] * 4 + role[1:]
            legal = np.isin(pairs, [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER]).sum()
            gone = (fault == BLANK) | (fault == DUPLICATE)
            cost, audit = cheapest_edits(np.where(gone, GONE, role + 4 * (fault == TRUNCATED)))
            counts = np.bincount(fault, minlength=4)[1:].tolist()
            rows.append((conv, gaps, *counts, len(pairs) - int(legal), cost, audit))
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))), names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))), names)

    return _faults(_own(turns)).mapInArrow(plan, PLAN)


def _own(turns: DataFrame) -> DataFrame:
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Apply each conversation's edits, which come before its turns."""
    conv, edits, place, last = None, iter(""), 0, ""
    for own, role, text, audit in rows:
        if audit is not None:
            for edit in edits:
                place, last = place + 1, "assistant" if last[:1] == "u" else "user"
                yield conv, place, last, "", edit
            conv, edits, place, last = own, iter(audit), 0, ""
            continue
        for edit in edits:
            if edit == "D":
                break
            place, last = place + 1, role if edit == "K" else "assistant" if last[:1] == "u" else "user"
            yield conv, place, last, "" if edit == "I" else text, edit
            if edit != "I":
                break
    for edit in edits:
        place, last = place + 1, "assistant" if last[:1] == "u" else "user"
        yield conv, place, last, "", edit


TURNS = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns of every repaired conversation, numbered from 1, with the edit that made each.

    A conversation's turns lie in one partition, in order.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(TURNS.names, r, strict=True)) for r in rows], TURNS)

        out, rows = [], (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "audit")), strict=True))
        for row in _repaired(rows):
            out.append(row)
            if len(out) == 5_000:
                yield table(out)
                out = []
        yield table(out)

    return (_own(turns).withColumn("audit", F.lit(None).cast("string"))
            .unionByName(plan.select("conv_id", "audit"), allowMissingColumns=True)
            .repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")
            .select("conv_id", "role", "text", "audit").mapInArrow(apply, from_arrow_schema(TURNS)))


def repaired_digests(turns: DataFrame) -> DataFrame:
    """``repaired_sha256`` of each conversation in ``repaired_turns``, as lines of ``role:text``, read in one stream."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, sha = None, None
        for batch in batches:
            done = []
            for own, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if own != conv or sha is None:
                    done += [(conv, sha.hexdigest())] if sha else []
                    conv, sha = own, hashlib.sha256()
                else:
                    sha.update(b"\n")
                sha.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], names)
        if sha:
            yield pa.RecordBatch.from_arrays([pa.array([conv]), pa.array([sha.hexdigest()])], names)

    names = ["conv_id", "repaired_sha256"]
    return turns.select("conv_id", "role", "text").mapInArrow(digest, "conv_id long, repaired_sha256 string")
