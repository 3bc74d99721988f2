"""Reading the raw input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comarca.schemas import RAW_TABLES


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema.

    Giving the schema skips the job that would otherwise read a file footer
    to infer it. The Parquet reader widens narrower numbers (int to long,
    float to double); a column stored as another kind fails the read
    instead of changing the plan. Column pruning and filter pushdown reach
    the scan as usual.
    """
    return spark.read.schema(RAW_TABLES[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def census_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "census_cells")


def census_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "census_revisions")


def school_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "school_registry")


def culture_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "culture_centres")
