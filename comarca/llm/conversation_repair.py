"""Conversation repair: the cheapest edits that give a conversation a proper structure.

A proper conversation has an optional system turn, then pairs of a user and an
assistant turn, or no turn at all. Turns are kept, given another role, deleted or
inserted. Costs are solved from the last turn back to the first, for each role that
can stand before a turn. Of these costs only every n-th row is stored, for n about
the square root of the number of turns. The walk forward computes a block of rows
again from the stored one after it, and takes the first edit, in the order of their
initials, that keeps the least cost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.llm.tables import stored
from comarca.llm.turns import ordered_turns

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: White space that can't make up a text, and what ends a whole one.
SPACE, ENDS = " \t\n\x0b\f\r", (".", "!", "?")
#: What stands before a turn: nothing, a system, a user or an assistant turn; and
#: which of these a new turn can be there.
_FOLLOWS = (2, 2, 3, 2)
_ROLES = (None, "system", "user", "assistant")
_INITIALS = "?sua"
#: A turn's code is its initial's place in _INITIALS and its fault's here.
FAULTS = ("none", "truncated", "duplicate", "blank")
_CODES = "ABCDEFGHIJKLMNOP"

Costs = tuple[float, float, float, float]


def _with_inserts(costs: Sequence[float]) -> Costs:
    user, assistant = min(costs[2], costs[3] + INSERT), min(costs[3], costs[2] + INSERT)
    return min(costs[0], user + INSERT), min(costs[1], user + INSERT), user, assistant


_END = _with_inserts((0, math.inf, math.inf, 0))


def _options(code: int, last: int, after: Costs) -> list[tuple[str, float, int]]:
    """What can be done with a turn: initial, least cost from here on, and what
    stands before the next turn."""
    kind, fault = divmod(code, 4)
    options = [("D", DELETE + after[last], last)]
    if fault < 2:
        if kind == _FOLLOWS[last] or (kind, last) == (1, 0):
            options.append(("K", fault * TRUNCATED + after[kind], kind))
        options.append(("R", REROLE + fault * TRUNCATED + after[_FOLLOWS[last]], _FOLLOWS[last]))
    return options


def _before(code: int, after: Costs) -> Costs:
    return _with_inserts([min(cost for _, cost, _ in _options(code, last, after)) for last in range(4)])


def cheapest_edits(codes: Sequence[int]) -> tuple[int, str, list[int | None], list[str | None]]:
    """The least cost, its edits' initials (ASCII-least of several), and for each edit
    the place of the turn that it takes, if any, and the role that it gives, if any."""
    step = math.isqrt(len(codes)) + 1
    costs, saved = _END, {}
    for i in range(len(codes), 0, -1):
        if i % step == 0:
            saved[i] = costs
        costs = _before(codes[i - 1], costs)
    edits, took, roles, last = [], [], [], 0

    def emit(edit: str, place: int | None, then: int) -> None:
        nonlocal last
        last = then
        edits.append(edit)
        took.append(place)
        roles.append(_ROLES[then] if edit in "IR" else None)

    for start in range(0, len(codes), step):
        block = codes[start : start + step]
        rows = [saved.get(start + step, _END)]
        for code in reversed(block):
            rows.append(_before(code, rows[-1]))
        for place, code in enumerate(block, start):
            here, after = rows.pop(), rows[-1]
            while True:
                best = next((o for o in _options(code, last, after) if o[1] == here[last]), None)
                if best and (best[0] == "D" or here[last] != here[_FOLLOWS[last]] + INSERT):
                    break
                emit("I", None, _FOLLOWS[last])
            emit(best[0], place, best[2])
    while _END[last]:
        emit("I", None, _FOLLOWS[last])
    return int(costs[0]), "".join(edits), took, roles


@lru_cache(1 << 12)
def _audit(codes: str) -> tuple:
    numbers = [_CODES.index(c) for c in codes]
    kinds = [_INITIALS[n // 4] for n in numbers]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(kinds, kinds[1:], strict=False))
    return illegal, *cheapest_edits(numbers)


_AUDIT = {"illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(), "took": pa.list_(pa.int32()), "roles": pa.list_(pa.string())}


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_audit(c) for c in batch.column("codes").to_pylist()]
        batch = batch.drop_columns(["codes"])
        columns = [pa.array([f[i] for f in found], t) for i, t in enumerate(_AUDIT.values())]
        yield pa.record_batch([*batch.columns, *columns], [*batch.schema.names, *_AUDIT])


class Repair(NamedTuple):
    """``report`` has a row for each conversation, ``turns`` one for each repaired turn."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(rows: DataFrame) -> Repair:
    """Repair all conversations in ``rows`` (conv_id, turn, role, text).

    Report: conv_id, gaps (turn numbers missing between the first and the last),
    blank, duplicate (role and text stood earlier) and truncated (no mark ends the
    text) turns by their first fault, illegal (neighbours whose roles can't follow
    each other), cost and audit, the edits' initials. Turns: conv_id, step (the
    edit's place in the audit), edit, turn, role, text; inserted ones have an empty
    text and no number.

    A role counts by its first letter. A null role or an empty one fits nowhere, and a
    null text is blank. Rows that repeat are duplicates. Turns with the same number
    stand by role and text. Rows with a null conv_id are left out, and other columns
    are ignored. No rows give no conversations. Of a conversation, one row holds 40
    bytes for each turn, but no texts.
    """
    turns = ordered_turns(rows)
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    initial = F.greatest(F.instr(F.lit(_INITIALS[1:]), F.substring(F.coalesce("role", F.lit("")), 1, 1)), F.lit(0))
    initial = F.when(F.coalesce(F.length("role"), F.lit(0)) == 0, 0).otherwise(initial)
    marks = turns.select("conv_id", "turn", "at", "role", F.sha2("text", 256).alias("same"), (text == "").alias("blank"), (~F.right(text, F.lit(1)).isin(*ENDS)).alias("cut"), initial.alias("kind"))
    first = marks.where("not blank").groupBy("conv_id", "role", "same").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), 3).when(F.col("first").isNull(), 2).when(F.col("cut"), 1).otherwise(0)
    marks = marks.join(first, "at", "left").select("conv_id", F.struct("at", "turn", fault.alias("fault"), "kind").alias("t"))
    listed = marks.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))

    known = F.filter("t.turn", lambda n: n.isNotNull())
    gaps = F.array_max(known) - F.array_min(known) + 1 - F.size(F.array_distinct(known))
    counts = [F.size(F.array_remove("t.fault", k)) for k in (3, 2, 1)]
    counts = [(F.size("t") - left).cast("long").alias(FAULTS[k]) for left, k in zip(counts, (3, 2, 1), strict=True)]
    codes = F.array_join(F.transform("t", lambda t: F.substring(F.lit(_CODES), t["kind"] * 4 + t["fault"] + 1, F.lit(1))), "")
    listed = listed.select("conv_id", F.col("t.at").alias("ats"), F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *counts, codes.alias("codes"))
    numbers = "conv_id long, ats array<long>, gaps long, blank long, duplicate long, truncated long"
    audits = listed.mapInArrow(_audits, f"{numbers}, illegal long, cost long, audit string, took array<int>, roles array<string>")
    audits = stored(audits, "conversation-audits")

    steps = audits.select("conv_id", "ats", "audit", F.posexplode(F.arrays_zip("took", "roles")).alias("step", "edit"))
    steps = steps.select("conv_id", "step", F.substring("audit", F.col("step") + 1, F.lit(1)).alias("edit"), F.get("ats", "edit.took").alias("at"), F.col("edit.roles").alias("given"))
    old = turns.select("at", "turn", "role", "text")
    repaired = steps.where("edit != 'D'").join(old, "at", "left").select(
        "conv_id", "step", "edit", "turn", F.coalesce("given", "role").alias("role"), F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text")
    )
    return Repair(audits.drop("ats", "took", "roles"), repaired)
