"""Conversations as ordered turns, and as paths that can be sorted.

A conversation's turns stand by turn number (missing ones first), then by role
and text. Rows are ranged over tasks by these, so a long conversation is spread
over several. Only numbers gather in one row for a conversation, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.llm.tables import stored
from comarca.llm.words import ragged

TURNS = ["conv_id", "turn", "role", "text"]


def ordered_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, at): ``at`` ascends with the order of the turns.

    Rows with a null ``conv_id`` belong to no conversation and are left out; equal
    rows all stay. Other columns are ignored.
    """
    types = {"conv_id": "long", "turn": "long", "role": "string", "text": "string"}
    turns = rows.select(*(F.col(c).cast(types[c]) for c in TURNS)).where("conv_id is not null")
    turns = turns.repartitionByRange("conv_id", "turn", "role").sortWithinPartitions(*TURNS)
    return stored(turns.withColumn("at", F.monotonically_increasing_id()), "turns")


def paths(turns: DataFrame, size: Column) -> DataFrame:
    """(conv_id, path, sizes, ats) of each conversation in ``turns``: two hashes for
    each turn's role and text, the ``size`` of each turn, and its ``at``.

    A row takes 32 bytes for each turn. A null role or text counts as empty.
    """
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    turn = F.struct("at", F.xxhash64(F.lit(1), *said).alias("h"), F.xxhash64(F.lit(2), *said).alias("g"), size.cast("long").alias("size"))
    listed = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("t"))
    path = F.flatten(F.transform("t", lambda t: F.array(t["h"], t["g"])))
    return listed.select("conv_id", path.alias("path"), F.col("t.size").alias("sizes"), F.col("t.at").alias("ats"))


def in_path_order(listed: DataFrame) -> DataFrame:
    """Rows of ``paths`` ranged and sorted, so that conversations with the same first
    turns are neighbours; copies are told apart by their id and so spread as well."""
    return listed.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")


def shared_turns(path: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many first turns each path has in common with the one before it; 0 for the
    first. ``path`` has two hashes a turn, and path ``i`` ends where ``at[i + 1]`` says."""
    n = np.diff(at) // 2
    shared = np.concatenate([[0], np.minimum(n[1:], n[:-1])]).astype(np.int64)
    a, b = (ragged(starts, 2 * shared[1:]) for starts in (at[:-2], at[1:-1]))
    differ = np.flatnonzero(path[a] != path[b])
    row = np.repeat(np.arange(1, len(n)), 2 * shared[1:])[differ]
    np.minimum.at(shared, row, (b[differ] - at[row]) // 2)
    return shared


def _digest(by: Sequence[str], texts: Sequence[str], between: str) -> Callable:
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sums, schema = None, [], None

        def row() -> pa.RecordBatch:
            ends = [v for seen, s in sums for v in (s.hexdigest(), seen)]
            return pa.record_batch([pa.array([v], t) for v, t in zip([*key, *ends], [*schema, *[pa.string(), pa.int64()] * len(sums)], strict=True)], names)

        names = [*by, *(f"{t}_{c}" for t in texts for c in ("sha256", "rows"))]
        for batch in batches:
            schema = [batch.schema.field(c).type for c in by]
            columns = [batch.column(c).to_pylist() for c in (*by, *texts)]
            for values in zip(*columns, strict=True):
                if values[: len(by)] != key:
                    if key is not None:
                        yield row()
                    key, sums = values[: len(by)], [(0, hashlib.sha256()) for _ in texts]
                for i, text in enumerate(values[len(by) :]):
                    if text is not None:
                        seen, total = sums[i]
                        total.update((between * bool(seen) + text).encode())
                        sums[i] = seen + 1, total
        if key is not None:
            yield row()

    return digest


def joined_sha256(rows: DataFrame, by: Sequence[str], order: Sequence[str], texts: Sequence[str], between: str = "") -> DataFrame:
    """For each group, the SHA-256 digest of each text column's rows joined in order,
    as ``<text>_sha256``, and how many there are, as ``<text>_rows``. Nulls are no rows.

    The texts stream through, so that a group of any size takes no memory.
    """
    kept = rows.select(*by, *order, *texts).repartition(*by).sortWithinPartitions(*by, *order)
    types = dict(rows.dtypes)
    schema = [f"{c} {types[c]}" for c in by] + [f"{t}_sha256 string, {t}_rows long" for t in texts]
    return kept.select(*by, *texts).mapInArrow(_digest(by, texts, between), ", ".join(schema))
