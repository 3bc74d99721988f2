"""Prefix trie of conversations: every sequence of first turns, and who shares it.

Conversations are sorted by their turns, so that those with the same first turns
stand together. How many turns each has in common with its neighbour, with the least
of these over every power of two rows (a sparse table), lets each prefix find by
binary search how far it reaches to either side, whatever the other prefixes do.

Sorted rows are cut into blocks of bounded size. A prefix that reaches over the edge
of its block gives a part for each block, and the parts are added up; there are few.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comarca.llm.tables import stored
from comarca.llm.turns import in_path_order, ordered_turns, paths, shared_turns
from comarca.llm.words import U, mix, ragged

#: Conversations in a block, as a power of two.
BLOCK_BITS = 13
_PART = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, first_end long, key string, parent_key string"


def least_over_powers(values: np.ndarray, least: Callable = np.minimum) -> list[np.ndarray]:
    """``[k][i]``: the least of the ``2 ** k`` values from ``i`` on."""
    rows = [values]
    while len(rows[-1]) > 1 << (len(rows) - 1):
        half = 1 << (len(rows) - 1)
        rows.append(least(rows[-1][:-half], rows[-1][half:]))
    return rows


def reach(table: list[np.ndarray], row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row around each ``row`` with the same first ``depth`` turns.
    ``table`` is that of the turns shared with the row before."""
    first, last = row.copy(), row.copy()
    for k in range(len(table) - 1, -1, -1):
        # rows last + 1 to last + 2^k, and first - 2^k + 1 to first
        i = np.minimum(last + 1, len(table[k]) - 1)
        last = np.where((last + 1 < len(table[k])) & (table[k][i] >= depth), last + (1 << k), last)
        i = first - (1 << k) + 1
        first = np.where((i > 0) & (table[k][np.maximum(i, 0)] >= depth), first - (1 << k), first)
    return first, last


def _least(table: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Least value from ``first`` to ``last``, by two runs that overlap."""
    k = np.frexp((last - first + 1).astype(float))[1] - 1
    out = np.empty(len(first), table[0].dtype)
    for power in np.unique(k):
        of = k == power
        out[of] = np.minimum(table[power][first[of]], table[power][last[of] - (1 << int(power)) + 1])
    return out


def _keys(path: np.ndarray) -> np.ndarray:
    """A name for each number of first turns of a path, from none to all."""
    place = mix(np.arange(len(path) // 2, dtype=U) + U(1))
    halves = [np.bitwise_xor.accumulate(np.concatenate([[U(k)], mix(path[k::2].view(U) + place)])) for k in (0, 1)]
    return np.array([f"{a:016x}{b:016x}" for a, b in zip(*(h.tolist() for h in halves), strict=True)], object)


def block_prefixes(table: pa.Table) -> pa.Table:
    """The prefixes of a block's conversations, or their parts within it.

    The block comes with the row before it and the row after it (side -1 and 1)."""
    table = table.sort_by("at")
    side, conv = table.column("side").to_numpy(), table.column("conv_id").to_numpy()
    path, sizes = (table.column(c).combine_chunks() for c in ("path", "sizes"))
    at = np.concatenate([[0], np.cumsum(path.value_lengths().to_numpy())]).astype(np.int64)
    path, length = path.flatten().to_numpy(), np.diff(at) // 2
    total = np.concatenate([[0], np.cumsum(sizes.flatten().to_numpy())])

    def size(row: np.ndarray, turns: np.ndarray) -> np.ndarray:
        return total[at[row] // 2 + turns] - total[at[row] // 2]

    shared = shared_turns(path, at)
    shared[0] = -1
    low, high = int(side[0] == -1), len(side) - 1 - int(side[-1] == 1)
    rows = np.arange(len(side))
    powers, least_conv = least_over_powers(shared), least_over_powers(np.where(side == 0, conv, np.iinfo(np.int64).max))

    # what each row adds to the prefixes that it shares with the row before it
    before = np.maximum(rows - 1, 0)
    leaf = np.cumsum(shared < length[before])
    same = np.cumsum(size(rows, np.maximum(shared, 0)))

    # candidates: prefixes that begin at a row, and all of the block's first row
    start = np.where(rows == low, 0, shared + 1)
    count = np.where((rows >= low) & (rows <= high), length - start + 1, 0)
    row, depth = np.repeat(rows, count), ragged(start, count)
    place = np.cumsum(count) - count
    first, last = reach(powers, row, depth)
    up_first, up_last = reach(powers, row, depth - 1)
    open_, up_open = (first < low) | (last > high), (up_first < low) | (up_last > high)
    begins = first >= low  # not in an earlier block
    first, last, up_first, up_last = np.maximum(first, low), np.minimum(last, high), np.maximum(up_first, low), np.minimum(up_last, high)

    root = depth == 0
    parent = place[up_first] + depth - 1 - start[up_first]
    children = np.bincount(parent[begins & ~root], minlength=len(row))
    later = last - first + ~begins
    from_ = first - ~begins
    above = size(first, np.maximum(depth - 1, 0))
    ends = length[first] == depth
    least, up_least = _least(least_conv, first, last), _least(least_conv, up_first, up_last)

    keys, up_keys = np.full(len(row), None, object), np.full(len(row), None, object)
    for edge in {low, high}:
        names = _keys(path[at[edge] : at[edge + 1]])
        for names_of, cut, d, a, b in ((keys, open_, depth, first, last), (up_keys, up_open & ~root, depth - 1, up_first, up_last)):
            of = np.flatnonzero(cut & (a <= edge) & (edge <= b))
            names_of[of] = names[d[of]]
    columns = [
        pa.array(least),
        pa.array(depth),
        pa.array(up_least, mask=root | up_open),
        pa.array(last - first + 1),
        pa.array(children),
        pa.array(leaf[last] - leaf[from_]),
        pa.array(same[last] - same[from_] - later * above),
        pa.array(conv[first], mask=~ends),
        pa.array(keys, pa.string()),
        pa.array(up_keys, pa.string()),
    ]
    return pa.table(columns, [c.split()[0] for c in _PART.split(", ")])


class Trie(NamedTuple):
    """``nodes`` has a row for each prefix, ``members`` one for each conversation."""

    nodes: DataFrame
    members: DataFrame


def conversation_trie(rows: DataFrame, ids: DataFrame | None = None, block_bits: int = BLOCK_BITS) -> Trie:
    """Nodes: a row for each distinct sequence of first turns (role and text), the empty one
    included, of the conversations in ``rows`` (conv_id, turn, role, text):

    conv_id, its smallest conversation, and depth, its number of turns, which name it
    together; parent_conv_id, that of the sequence less its last turn; n_convs,
    conversations that begin so; n_children, sequences with one more turn; n_leaves,
    sequences from here on that none continues; saved, bytes of text from here on that
    a trie doesn't repeat; and first_end, the smallest conversation that is this very
    sequence, if any. Members: conv_id, and h and g, two hashes that name its whole
    sequence.

    ``ids`` can name conversations without turns. Turns stand by number (missing ones
    first), role and text; a null role or text counts as empty. Conversations with
    equal turns share all their prefixes. Rows with a null conv_id are left out, and
    other columns are ignored. Without conversations there are no rows. One row holds
    32 bytes for each turn of a conversation, but no texts.
    """
    listed = paths(ordered_turns(rows), F.octet_length(F.coalesce("text", F.lit("")))).drop("ats")
    if ids is not None:
        named = ids.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        empty = F.array().cast("array<long>")
        listed = named.join(listed, "conv_id", "full").select("conv_id", *(F.coalesce(c, empty).alias(c) for c in ("path", "sizes")))
    listed = stored(in_path_order(listed).withColumn("at", F.monotonically_increasing_id()), "conversations-in-order")

    block = F.shiftright("at", block_bits)
    order = Window.orderBy("block")
    edges = listed.groupBy(block.alias("block")).agg(F.min("at").alias("low"), F.max("at").alias("high"))
    edges = edges.select("block", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after"))
    near = edges.select("block", F.explode(F.array(*(F.struct(F.col(at).alias("at"), F.lit(side).alias("side")) for at, side in (("before", -1), ("after", 1))))).alias("n"))
    near = listed.join(near.select("block", "n.*").where("at is not null"), "at").select("block", "side", *listed.columns)
    blocks = listed.select(block.alias("block"), F.lit(0).alias("side"), *listed.columns).union(near)
    parts = stored(blocks.groupBy("block").applyInArrow(block_prefixes, _PART), "conversation-prefixes")

    whole = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "first_end", "parent_key"]
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    joined = parts.where("key is not null").groupBy("key", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, F.min("first_end").alias("first_end"), F.max("parent_key").alias("parent_key"), F.lit(None).cast("long").alias("parent_conv_id"))
    joined = stored(joined, "conversation-prefixes-joined")
    above = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    nodes = parts.where("key is null").select(whole).union(joined.select(whole)).join(above, "parent_key", "left")
    nodes = nodes.select("conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children", (F.col("n_leaves") + 1).alias("n_leaves"), "saved", "first_end")
    return Trie(nodes, listed.select("conv_id", F.xxhash64(F.lit(1), "path").alias("h"), F.xxhash64(F.lit(2), "path").alias("g")))
