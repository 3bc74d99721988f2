"""Helpers to compare a Spark result with a DuckDB statement as multisets."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("census_cells", "census_revisions", "school_registry", "culture_centres")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    return v


def duckdb_rows(tables_dir: str | dict[str, str], sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` over the raw tables of one folder, or of the folder each
    table name maps to."""
    folders = tables_dir if isinstance(tables_dir, dict) else {t: tables_dir for t in TABLES}
    con = duckdb.connect()
    for t, folder in folders.items():
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = multiset(spark_rows), multiset(sql_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
