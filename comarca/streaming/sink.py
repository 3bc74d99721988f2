"""An append-only, replay-safe table for ``foreachBatch`` outputs.

A micro-batch writes its rows into a fresh attempt folder
``<root>/data/batch_id=<id>/attempt=<uuid>``, then appends one row
(batch_id, attempt) to ``<root>/commits``. Readers take, for each batch id,
one committed attempt. A batch replayed after a failure writes a new attempt
instead of replacing the old one, and an attempt that stopped before its
commit row is never read, so every batch counts exactly once and nothing is
ever deleted.

A long-running stream can be compacted: the merge of every committed batch
up to the newest one is written as one table with its own commit row, and
readers then take that table plus the batches after it, so the number of
small batch folders a reader opens stops growing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATA = "data"
COMMITS = "commits"
COMPACTED = "compacted"
COMPACTIONS = "compactions"


def _row(spark: SparkSession, **values: int | str) -> DataFrame:
    """A table of one row that a single task writes; whole numbers are longs."""
    typed = [F.lit(v).cast("bigint" if isinstance(v, int) else "string").alias(name) for name, v in values.items()]
    return spark.range(0, 1, 1, 1).select(*typed)


def write_batch(batch: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows and commit them."""
    base = root.rstrip("/")
    # A leading letter keeps the attempt a text partition value.
    attempt = "a" + uuid.uuid4().hex
    batch.write.mode("errorifexists").parquet(f"{base}/{DATA}/batch_id={batch_id}/attempt={attempt}")
    _row(batch.sparkSession, batch_id=batch_id, attempt=attempt).write.mode("append").parquet(f"{base}/{COMMITS}")


def _chosen(spark: SparkSession, root: str) -> DataFrame:
    """One committed attempt per batch id (the smallest attempt name)."""
    commits = spark.read.schema("batch_id bigint, attempt string").parquet(f"{root.rstrip('/')}/{COMMITS}")
    return commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def _data(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.option("basePath", f"{root.rstrip('/')}/{DATA}").parquet(f"{root.rstrip('/')}/{DATA}")


def _newest_compaction(spark: SparkSession, root: str) -> DataFrame | None:
    """(through, attempt) of the newest committed compaction (zero or one
    row), or None when the table was never compacted."""
    try:
        commits = spark.read.schema("through bigint, attempt string").parquet(f"{root.rstrip('/')}/{COMPACTIONS}")
    except AnalysisException:
        return None
    newest = commits.agg(F.max("through").alias("through"))
    return commits.join(newest, "through").groupBy("through").agg(F.min("attempt").alias("attempt"))


def committed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every committed batch, each batch once; carries batch_id.
    After a compaction, its merged rows stand for every batch up to the
    one it covers (they carry that batch's id)."""
    data = _data(spark, root).withColumn("batch_id", F.col("batch_id").cast("bigint"))
    batches = data.join(_chosen(spark, root), ["batch_id", "attempt"], "left_semi").drop("attempt")
    compaction = _newest_compaction(spark, root)
    if compaction is None:
        return batches
    base = f"{root.rstrip('/')}/{COMPACTED}"
    compacted = (
        spark.read.option("basePath", base)
        .parquet(base)
        .withColumn("through", F.col("through").cast("bigint"))
        .join(compaction, ["through", "attempt"], "left_semi")
        .drop("attempt")
        .withColumnRenamed("through", "batch_id")
    )
    # The compaction table has at most one row, so this semi join is a
    # broadcast comparison against one number.
    newer = batches.join(
        compaction.select(F.col("through").alias("_through")), F.col("batch_id") > F.col("_through"), "left_semi"
    )
    return newer.unionByName(compacted)


def compact(spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame]) -> int | None:
    """Merge every committed batch (and an earlier compaction) into one
    compacted table and commit it; return the newest batch id it covers, or
    None when there is nothing to compact.

    ``merge`` must combine rows of the batch schema into rows of the same
    schema and be associative, so a compaction can itself be merged later.
    The covered batch id is fixed before the merge is written, so batches
    committed meanwhile are left to the next reader or compaction. The
    table must have received at least one batch.
    """
    rows = committed_rows(spark, root)
    through = rows.agg(F.max("batch_id")).first()[0]
    if through is None:
        return None
    merged = merge(rows.filter(F.col("batch_id") <= through).drop("batch_id"))
    base = root.rstrip("/")
    attempt = "a" + uuid.uuid4().hex
    merged.write.mode("errorifexists").parquet(f"{base}/{COMPACTED}/through={through}/attempt={attempt}")
    _row(spark, through=through, attempt=attempt).write.mode("append").parquet(f"{base}/{COMPACTIONS}")
    return through


def latest_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest committed batch (for outputs where every batch
    holds the complete result)."""
    newest = _chosen(spark, root).orderBy(F.col("batch_id").desc()).limit(1)
    data = _data(spark, root).withColumn("batch_id", F.col("batch_id").cast("bigint"))
    return data.join(newest, ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")
