"""Streams over delivered files: after every file has arrived, across a stop
and a restart on the same checkpoint, the result equals the batch plan."""

from __future__ import annotations

import csv
import os

from pyspark.sql import functions as F

from comarca.plans import census, directory
from comarca.schemas import CULTURE_CENTRES, SCHOOL_REGISTRY, without
from comarca.sources import tables
from comarca.streaming.coverage import (
    compact_population_state,
    current_counts,
    population_wide_current,
    start_centre_counts_stream,
    start_population_stream,
    start_school_counts_stream,
)

from .compare import multiset
from .conftest import data_dir
from .workbooks import write


def _as_number(v):
    return int(v) if v is not None and v.isdigit() and str(int(v)) == v else v


def test_population_stream_resumes_without_counting_twice(spark, scratch_dir):
    cells = tables.census_cells(spark, data_dir("sf0.001"))
    by_source: dict[str, dict[int, list]] = {}
    for r in cells.collect():
        by_source.setdefault(r["source"], {})[r["pos"]] = [_as_number(r[c]) for c in ("c0", "c1", "c2", "c3")]
    sources = sorted(by_source)
    assert len(sources) >= 2
    landing, state, ck = (os.path.join(scratch_dir, n) for n in ("landing", "state", "ck"))
    os.makedirs(landing)

    write(os.path.join(landing, sources[0]), by_source[sources[0]])
    start_population_stream(spark, landing, state, ck).awaitTermination()
    first = population_wide_current(spark, state).count()
    assert first > 0

    for s in sources[1:]:
        write(os.path.join(landing, s), by_source[s])
    start_population_stream(spark, landing, state, ck, files_per_trigger=1).awaitTermination()
    # A restart with nothing new changes nothing.
    start_population_stream(spark, landing, state, ck).awaitTermination()

    want = census.population_wide(census.census_tidy(cells))
    got = population_wide_current(spark, state)
    assert got.columns == want.columns
    assert multiset([tuple(r) for r in got.collect()]) == multiset([tuple(r) for r in want.collect()])


def test_population_state_compaction_keeps_the_result(spark, scratch_dir):
    cells = tables.census_cells(spark, data_dir("sf0.001"))
    by_source: dict[str, dict[int, list]] = {}
    for r in cells.collect():
        by_source.setdefault(r["source"], {})[r["pos"]] = [_as_number(r[c]) for c in ("c0", "c1", "c2", "c3")]
    sources = sorted(by_source)
    landing, state, ck = (os.path.join(scratch_dir, n) for n in ("landing", "state", "ck"))
    os.makedirs(landing)
    want = census.population_wide(census.census_tidy(cells))

    def current():
        return multiset([tuple(r) for r in population_wide_current(spark, state).collect()])

    half = len(sources) // 2
    for s in sources[:half]:
        write(os.path.join(landing, s), by_source[s])
    start_population_stream(spark, landing, state, ck, files_per_trigger=1).awaitTermination()
    before = current()
    first = compact_population_state(spark, state)
    assert first is not None
    assert current() == before

    for s in sources[half:]:
        write(os.path.join(landing, s), by_source[s])
    start_population_stream(spark, landing, state, ck, files_per_trigger=1).awaitTermination()
    assert current() == multiset([tuple(r) for r in want.collect()])
    second = compact_population_state(spark, state)
    assert second > first
    # A compaction with nothing new, then a restart with nothing new.
    assert compact_population_state(spark, state) == second
    start_population_stream(spark, landing, state, ck).awaitTermination()
    assert current() == multiset([tuple(r) for r in want.collect()])


def test_centre_counts_stream_counts_every_row_once(spark, scratch_dir):
    centres = tables.culture_centres(spark, data_dir("sf0.001"))
    names = [f.name for f in without(CULTURE_CENTRES, "source", "pos").fields]
    rows = centres.orderBy("pos").select(*[F.col(n).cast("string") for n in names]).collect()
    landing, out, ck = (os.path.join(scratch_dir, n) for n in ("landing", "out", "ck"))
    os.makedirs(landing)

    def deliver(part: int, chunk) -> None:
        with open(os.path.join(landing, f"centres-{part}.csv"), "w", newline="", encoding="utf-8") as f:
            w = csv.writer(f, lineterminator="\n")
            w.writerow(names)
            for r in chunk:
                w.writerow(["" if v is None else v for v in r])

    half = len(rows) // 2
    deliver(0, rows[:half])
    start_centre_counts_stream(spark, landing, out, ck).awaitTermination()
    deliver(1, rows[half:])
    start_centre_counts_stream(spark, landing, out, ck).awaitTermination()
    start_centre_counts_stream(spark, landing, out, ck).awaitTermination()

    facts = directory.centre_facts(centres)
    want = facts.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("centres"), F.count(F.when(F.col("capacity") > 100, 1)).alias("large_centres")
    )
    got = current_counts(spark, out)
    assert multiset([tuple(r) for r in got.collect()]) == multiset([tuple(r) for r in want.collect()])
    assert got.agg(F.sum("centres")).first()[0] == centres.count()


def test_sink_counts_a_replayed_batch_once_and_skips_uncommitted_attempts(spark, scratch_dir):
    from comarca.streaming.sink import DATA, committed_rows, latest_rows, write_batch

    root = os.path.join(scratch_dir, "sink")
    rows = spark.createDataFrame([(1, 10), (2, 20)], "department_id long, n long")
    write_batch(rows, root, 0)
    write_batch(rows, root, 0)  # the same batch replayed after a failure
    write_batch(rows.withColumn("n", F.col("n") + 1), root, 1)
    # An attempt that stopped before its commit row.
    rows.write.parquet(os.path.join(root, DATA, "batch_id=2", "attempt=astopped"))
    got = committed_rows(spark, root)
    assert sorted((r["batch_id"], r["department_id"], r["n"]) for r in got.collect()) == [
        (0, 1, 10), (0, 2, 20), (1, 1, 11), (1, 2, 21),
    ]
    assert sorted(tuple(r) for r in latest_rows(spark, root).collect()) == [(1, 11), (2, 21)]


def test_sink_compaction_counts_each_batch_once(spark, scratch_dir):
    from comarca.streaming.sink import COMPACTED, committed_rows, compact, write_batch

    def merge(df):
        return df.groupBy("department_id").agg(F.sum("n").alias("n"))

    root = os.path.join(scratch_dir, "sink")
    rows = spark.createDataFrame([(1, 10), (2, 20)], "department_id long, n long")
    write_batch(rows, root, 0)
    write_batch(rows, root, 0)  # the same batch replayed after a failure
    write_batch(rows.withColumn("n", F.col("n") + 1), root, 1)
    assert compact(spark, root, merge) == 1
    # A compaction that stopped before its commit row.
    rows.write.parquet(os.path.join(root, COMPACTED, "through=5", "attempt=astopped"))
    write_batch(rows.withColumn("n", F.lit(100)), root, 2)
    got = sorted((r["batch_id"], r["department_id"], r["n"]) for r in committed_rows(spark, root).collect())
    assert got == [(1, 1, 21), (1, 2, 41), (2, 1, 100), (2, 2, 100)]
    assert compact(spark, root, merge) == 2
    got = sorted((r["batch_id"], r["department_id"], r["n"]) for r in committed_rows(spark, root).collect())
    assert got == [(2, 1, 121), (2, 2, 141)]


def test_state_of_counts_has_few_parts(spark, scratch_dir):
    # One made-up registry sheet; the state has a row per department.
    names = without(SCHOOL_REGISTRY, "source", "pos").names
    landing, state, ck = (os.path.join(scratch_dir, n) for n in ("landing", "state", "ck"))
    os.makedirs(landing)
    listing = {"school_id": 1, "locality_id": 6427010, "mainstream": "1", "nursery": "1"}
    write(os.path.join(landing, "a.xlsx"), {6: names, 7: [listing.get(n) for n in names]})
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        start_school_counts_stream(spark, landing, state, ck).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert [tuple(r) for r in current_counts(spark, state).collect()] == [(6427, 1, 1)]
    assert len([p for p in os.listdir(os.path.join(ck, "state", "0")) if p.isdigit()]) <= 8
