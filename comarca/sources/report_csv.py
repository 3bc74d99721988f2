"""Report export as headed CSV with a leading 0-based index column.

The format matches spreadsheet-style exports: the header starts with an
empty name, each data row starts with its position in the report's order,
text keeps its spaces, fields with commas, quotes or line breaks are quoted
with inner quotes doubled, and NULL (like empty text) is an empty field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

INDEX = "index"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_report_csv(report: DataFrame, path: str, order: Sequence[Column]) -> None:
    """Write ``report`` under ``path`` as one CSV file in ``order``.

    A report has one row per department or province, a size bounded by the
    geography rather than by the input, so it is numbered in a single
    ordered pass and written as a single file that keeps that order.
    """
    numbered = report.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint").alias(INDEX), *report.columns
    )
    header = [""] + report.columns
    numbered.toDF(*header).coalesce(1).write.options(**_CSV_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported report back: index, then the report's columns with
    their declared types, in index order. Names may hold line breaks."""
    full = StructType([StructField(INDEX, LongType(), True), *schema.fields])
    opts = {k: v for k, v in _CSV_OPTIONS.items() if k != "emptyValue"}
    return spark.read.options(**opts, multiLine="true").schema(full).csv(path).orderBy(INDEX)
