"""Sharding on a consistent-hash ring with bounded loads.

Every shard owns many places on a ring of cells, and a row's key hashes to a
cell. The row goes to the shard owning the next place clockwise; if that shard
is full, it goes on clockwise to the next one with room. Full shards make the
balance certain, and the ring keeps most rows where they were when a shard is
added.

Only the number of rows in each cell reaches the driver: 4096 numbers at any
size. Ranks inside a cell come from a window over parts of bounded size and a
running sum over these parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comarca.llm.tables import stored

CELL_BITS = 12
#: Rows that one window partition ranks, on average.
PART_ROWS = 50_000


def ring_owners(spark, shards: int, places: int = 128) -> list[int]:
    """The shard that owns each cell: that of the next place clockwise. Two
    places in one cell: the smaller hash wins."""
    names = spark.range(shards * places).select(
        F.expr(f"cast(id div {places} as int)").alias("shard"), F.xxhash64(F.lit("place"), "id").alias("at")
    )
    cell = F.shiftrightunsigned("at", 64 - CELL_BITS)
    taken = {r.cell: r.shard for r in names.select(cell.alias("cell"), "shard", "at").orderBy(F.desc("at")).collect()}
    owners, owner = [0] * (1 << CELL_BITS), taken[min(taken)]
    for c in reversed(range(1 << CELL_BITS)):
        owners[c] = owner = taken.get(c, owner)
    return owners


def deal_cells(counts: dict[int, int], owners: list[int], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Runs of a cell's ranks and where they go: (cell, first rank, end rank,
    shard, first slot). ``room`` has each shard's capacity."""
    room, filled, runs, cells = list(room), [0] * len(room), [], len(owners)
    for cell in sorted(counts):
        rank, left, at = 0, counts[cell], cell
        while left:
            shard = owners[at % cells]
            n = min(left, room[shard])
            if n:
                runs.append((cell, rank, rank + n, shard, filled[shard]))
                room[shard], filled[shard] = room[shard] - n, filled[shard] + n
                rank, left = rank + n, left - n
            at += 1
            if at - cell > cells:  # no place left on the ring belongs to a shard with room
                at, owners = cell, [max(range(len(room)), key=room.__getitem__)] * cells
    return runs


def shard_rows(
    docs: DataFrame, shards: int = 16, slack: float = 0.0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot), one row for each row of ``docs``.

    ``slack`` is the share by which a shard may exceed the mean; without it
    shards differ by one row at most. ``size`` is the text's UTF-8 bytes
    plus 1, ``slot`` counts a shard's rows from 0 without gaps. A null text has
    no bytes and a null checksum; null and repeated ids are placed like any
    other key. Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.col(text_col).cast("string")
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(F.lit("row"), F.col(id_col)).alias("at"),
    )
    rows = stored(rows.withColumn("cell", F.shiftrightunsigned("at", 64 - CELL_BITS).cast("int")), "ring-rows")
    counts = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}
    total = sum(counts.values())
    even = [total // shards + (i < total % shards) for i in range(shards)]
    room = [max(n, int(total * (1 + slack) / shards)) for n in even]
    runs = deal_cells(counts, ring_owners(spark, shards), room) or [(0, 0, 0, 0, 0)]
    values = ",".join(f"({c},{a}L,{b}L,{s},{t}L)" for c, a, b, s, t in runs)
    runs = spark.sql(f"SELECT * FROM VALUES {values} AS runs(cell, low, high, shard, slot)")

    parts = max(1, total // (PART_ROWS << CELL_BITS))
    rows = rows.withColumn("part", F.pmod("at", F.lit(parts)))
    before = Window.partitionBy("cell").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("cell", "part").count().withColumn("begin", F.coalesce(F.sum("count").over(before), F.lit(0)))
    starts = starts.join(runs, "cell").where("low < begin + count and high > begin")
    order = Window.partitionBy("cell", "part").orderBy("at", "doc_id", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(order) - 1)
    placed = ranked.join(starts, ["cell", "part"]).where("begin + rank >= low and begin + rank < high")
    return placed.select("doc_id", "size", "text_crc32", "shard", F.expr("slot + begin + rank - low").alias("slot"))
