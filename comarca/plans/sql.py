"""Ad hoc SQL over named tables, where each result can feed the next
statement."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession


def run_statements(
    spark: SparkSession, tables: Mapping[str, DataFrame], statements: Iterable[tuple[str, str]]
) -> DataFrame:
    """Register ``tables`` as temporary views, then run each ``(name, sql)``
    in turn, registering its result under ``name``; return the last result.

    Statements are Spark SQL. Names of views are session-scoped, so later
    statements and later calls see earlier results.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    result = None
    for name, sql in statements:
        result = spark.sql(sql)
        result.createOrReplaceTempView(name)
    if result is None:
        raise ValueError("no statement given")
    return result
