"""Order-dependent operators that stay distributed on hot partitions.

A plain ``Window.partitionBy(source).orderBy(pos)`` sends a whole source to
one task, and an unpartitioned window sends the whole table. Both operators
here split each ordered group into buckets of ``bucket_rows`` positions, do
the row-level work per bucket in parallel, and settle what crosses bucket
boundaries through a per-bucket summary with one row per bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comarca.config import ORDER_BUCKET_ROWS

_BUCKET = "_order_bucket"


def _with_bucket(df: DataFrame, order: str, bucket_rows: int) -> DataFrame:
    return df.withColumn(_BUCKET, F.floor(F.col(order) / F.lit(bucket_rows)).cast("bigint"))


def carry_forward(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    values: Mapping[str, Column],
    bucket_rows: int = ORDER_BUCKET_ROWS,
) -> DataFrame:
    """Add, for each output name, the latest non-NULL value of its expression
    at or before the row within ``by`` in ``order``.

    Values are carried whole (use a struct to carry several fields together,
    so a NULL field is never filled from an earlier row). Rows with nothing
    at or before them get NULL. Rows sharing an ``order`` value must be
    identical copies for the result to be deterministic.

    Plan: one shuffle of the rows on (by, bucket) for a running ``last``.
    Only rows that carry a value feed the per-bucket summary (markers are
    sparse, so the sort behind the struct ``max`` sees few rows); a
    distinct list of buckets, a hash aggregate, is unioned in so a bucket
    without values still gets its carry-in from a small window over the
    summaries.
    """
    names = list(values)
    marked = _with_bucket(df, order, bucket_rows)
    for name, expr in values.items():
        marked = marked.withColumn(f"_v_{name}", expr)
    keys = [*by, _BUCKET]

    carries = reduce(lambda a, b: a | b, [F.col(f"_v_{n}").isNotNull() for n in names])
    last_values = (
        marked.filter(carries)
        .groupBy(*keys)
        .agg(
            *[
                F.max(
                    F.when(
                        F.col(f"_v_{n}").isNotNull(),
                        F.struct(F.col(order).alias("o"), F.col(f"_v_{n}").alias("v")),
                    )
                ).alias(f"_last_{n}")
                for n in names
            ]
        )
        .withColumn("_summary", F.lit(1))
    )
    buckets = marked.select(*keys).distinct().withColumn("_summary", F.lit(0))
    summary = buckets.unionByName(last_values, allowMissingColumns=True)
    # A bucket's own row sorts before its summary row, so its carry-in sees
    # only earlier buckets.
    before = Window.partitionBy(*by).orderBy(_BUCKET, "_summary").rowsBetween(Window.unboundedPreceding, -1)
    carry_in = summary.select(
        *keys,
        "_summary",
        *[F.last(F.col(f"_last_{n}.v"), ignorenulls=True).over(before).alias(f"_in_{n}") for n in names],
    ).filter(F.col("_summary") == 0).drop("_summary")

    running = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Sheet rows shrink to a few bytes in a shuffle. Partitions merged by that size
    # would hold so many that sorting them takes gigabytes; a given number stays.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    filled = marked.repartition(parts, *keys).select(
        "*", *[F.last(F.col(f"_v_{n}"), ignorenulls=True).over(running).alias(f"_run_{n}") for n in names]
    )
    out = filled.join(carry_in, keys, "left")
    for n in names:
        out = out.withColumn(n, F.coalesce(F.col(f"_run_{n}"), F.col(f"_in_{n}")))
    drop = [_BUCKET] + [f"_{p}_{n}" for n in names for p in ("v", "run", "in")]
    return out.drop(*drop)


def _prefix_offsets(counts: DataFrame, keys: Sequence[str], parts: int, checkpoint: bool | None = None) -> DataFrame:
    """Per row of ``counts`` (one per bucket, ``_n`` rows each): ``_offset``,
    the number of rows in all earlier buckets in ``keys`` order.

    A distributed prefix sum, so the number of buckets (one per file even
    for small files) is never gathered in one task: the summary is range
    partitioned on ``keys``, each range sums its own rows, and the ranges
    are offset by a table with one row per range. Both branches must see the
    same ranges. By default both read one shared exchange (Spark reuses an
    identical exchange within a plan, and a lost map output is recomputed
    with the same range bounds), so no extra job runs; with exchange reuse
    switched off, the ranged summary is checkpointed into the session's
    checkpoint folder instead (``checkpoint=None`` decides from that).
    """
    spark = counts.sparkSession
    reuse = spark.conf.get("spark.sql.exchange.reuse", "true").lower() == "true"
    if checkpoint is None:
        checkpoint = not reuse
    ranged = counts.repartitionByRange(parts, *keys).withColumn("_part", F.spark_partition_id())
    if checkpoint:
        if spark.sparkContext.getCheckpointDir() is None:
            raise RuntimeError("gap-free ids need spark.sql.exchange.reuse or spark.checkpoint.dir")
        ranged = ranged.checkpoint()
    elif not reuse:
        raise RuntimeError("gap-free ids without a checkpoint need spark.sql.exchange.reuse")
    within = Window.partitionBy("_part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(*keys, "_part", F.coalesce(F.sum("_n").over(within), F.lit(0)).alias("_local"))
    # One row per range: small enough for a single ordered pass.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = ranged.groupBy("_part").agg(F.sum("_n").alias("_total")).select(
        "_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_base")
    )
    return local.join(bases, "_part").select(*keys, (F.col("_base") + F.col("_local")).alias("_offset"))


def row_id(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    out: str,
    bucket_rows: int = ORDER_BUCKET_ROWS,
) -> DataFrame:
    """Add a gap-free 0-based id in the total order (``by`` ascending in
    binary text order, then ``order`` ascending).

    Unlike ``monotonically_increasing_id`` the ids have no gaps. Each bucket
    numbers its rows in parallel; its offset is the number of rows in all
    earlier buckets, a distributed prefix sum over one row per bucket.
    Bucket sizes are counted apart: partial counts shuffle about one row for
    each bucket and task. The count only needs the key and position columns,
    so Spark prunes its copy of the input to those; an input whose plan is
    expensive should be written first.
    Rows sharing a position must be identical copies.
    """
    marked = _with_bucket(df, order, bucket_rows)
    keys = [*by, _BUCKET]
    within = Window.partitionBy(*keys).orderBy(order)
    numbered = marked.withColumn("_rank", F.row_number().over(within))
    counts = marked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    offsets = _prefix_offsets(counts, keys, parts)
    return (
        numbered.join(offsets, keys, "left")
        .withColumn(out, (F.col("_offset") + F.col("_rank") - 1).cast("bigint"))
        .drop(_BUCKET, "_rank", "_offset")
    )


def take_prefix(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    n: int,
    bucket_rows: int = ORDER_BUCKET_ROWS,
) -> DataFrame:
    """The first ``n`` rows in the total order (``by``, then ``order``).

    A large ``n`` never gathers rows in one task the way ``orderBy().limit(n)``
    does. The rows of every bucket are counted first; only buckets that begin
    before the cut are shuffled and numbered, and nothing is written.
    """
    marked = _with_bucket(df, order, bucket_rows)
    keys = [*by, _BUCKET]
    counts = marked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    begun = _prefix_offsets(counts, keys, parts).where(F.col("_offset") < n)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    kept = marked.join(begun, keys).withColumn("_rank", rank).where(F.col("_offset") + F.col("_rank") <= n)
    return kept.drop(_BUCKET, "_rank", "_offset")
