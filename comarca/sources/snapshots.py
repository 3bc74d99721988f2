"""Versioned table sets: write a set of tables atomically as one snapshot.

Each run writes its tables under ``<root>/<run id>/<table>`` and, only after
every table is complete, a manifest table ``<root>/<run id>/_manifest`` with
one row per table. Readers take the newest run that has a manifest, so a run
stopped part way is never read, and a rerun replaces the tables for readers
without deleting anything an earlier run wrote.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.sources.workspace import new_run_id

MANIFEST = "_manifest"


def write_tables(spark: SparkSession, paths: Mapping[str, str], tables: Mapping[str, DataFrame], threads: int = 8) -> dict[str, int]:
    """Write independent tables at the same time and return their row
    counts (read back from storage).

    Each write is its own Spark job, submitted from its own driver thread,
    so the scheduler runs the small jobs side by side instead of one after
    another. The first failure is raised once every write has ended.
    """

    def write(name: str) -> int:
        tables[name].write.mode("errorifexists").parquet(paths[name])
        return spark.read.parquet(paths[name]).count()

    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(tables)))) as pool:
        futures = {name: pool.submit(write, name) for name in tables}
        wait(futures.values())
    return {name: f.result() for name, f in futures.items()}


def write_snapshot(spark: SparkSession, root: str, tables: Mapping[str, object], run_id: str | None = None) -> DataFrame:
    """Write each table, then the manifest; return the manifest rows
    (name, rows) in the order given.

    ``tables`` maps a name to a DataFrame or to a callable taking the dict
    of tables already written (read back from storage) and returning one,
    so later tables can be derived from earlier ones without recomputing
    their lineage. DataFrames are written first, side by side; callables
    follow in the order given.
    """
    run = run_id or new_run_id()
    base = f"{root.rstrip('/')}/{run}"
    paths = {name: f"{base}/{name}" for name in tables}
    plain = {name: t for name, t in tables.items() if not callable(t)}
    counts = write_tables(spark, paths, plain)
    written = {name: spark.read.parquet(paths[name]) for name in plain}
    for name, table in tables.items():
        if callable(table):
            counts.update(write_tables(spark, paths, {name: table(written)}))
            written[name] = spark.read.parquet(paths[name])
    manifest = spark.createDataFrame(
        [(i, name, counts[name], run) for i, name in enumerate(tables)],
        "ordinal int, name string, rows bigint, run string",
    )
    manifest.coalesce(1).write.mode("errorifexists").json(f"{base}/{MANIFEST}")
    return read_manifest(spark, root, run)


def read_manifest(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    path = f"{root.rstrip('/')}/{run_id}/{MANIFEST}"
    return (
        spark.read.schema("ordinal int, name string, rows bigint, run string")
        .json(path)
        .orderBy("ordinal")
        .select("name", "rows")
    )


def latest_run(spark: SparkSession, root: str) -> str:
    """Id of the newest complete run under ``root``."""
    manifests = spark.read.schema("ordinal int, name string, rows bigint, run string").json(
        f"{root.rstrip('/')}/*/{MANIFEST}"
    )
    row = manifests.agg(F.max("run").alias("run")).first()
    if row is None or row["run"] is None:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    return row["run"]


def read_snapshot(spark: SparkSession, root: str, run_id: str | None = None) -> dict[str, DataFrame]:
    """The tables of a run (default: the newest complete one) by name."""
    run = run_id or latest_run(spark, root)
    names = [r["name"] for r in read_manifest(spark, root, run).collect()]
    return {name: spark.read.parquet(f"{root.rstrip('/')}/{run}/{name}") for name in names}
