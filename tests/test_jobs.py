"""Whole jobs: the model snapshot, the report job, the CSV export format,
ad hoc SQL over the model and approximate box-plot quartiles."""

from __future__ import annotations

import glob
import math
import os
import re

from pyspark.sql import functions as F

from comarca import jobs
from comarca.plans import census, directory, model_sql, reports
from comarca.sources.snapshots import latest_run, read_snapshot

from .compare import duckdb_rows, multiset
from .conftest import data_dir

MODEL_TABLES = [
    "province_dim",
    "department_dim",
    "population_long",
    "centre_table",
    "mail_dim",
    "centre_mail_bridge",
    "school_table",
    "level_lookup",
    "school_level_bridge",
]


def _rows(df):
    return multiset([tuple(r) for r in df.collect()])


def test_build_model_writes_nine_tables_and_reruns_alike(spark, scratch_dir):
    tables = data_dir("sf0.001")
    root = os.path.join(scratch_dir, "model")
    first = jobs.build_model_job(spark, tables, root)
    assert [r["name"] for r in first.collect()] == MODEL_TABLES
    _, want = duckdb_rows(tables, model_sql.BUILD_MODEL_SQL)
    assert _rows(first) == multiset(want)
    run1 = latest_run(spark, root)
    snap1 = read_snapshot(spark, root, run1)

    second = jobs.build_model_job(spark, tables, root)
    run2 = latest_run(spark, root)
    assert run2 > run1
    assert _rows(second) == _rows(first)
    snap2 = read_snapshot(spark, root)
    for name in MODEL_TABLES:
        assert _rows(snap2[name]) == _rows(snap1[name]), name


def test_a_run_without_manifest_is_never_read(spark, scratch_dir):
    tables = data_dir("sf0.001")
    root = os.path.join(scratch_dir, "model")
    jobs.build_model_job(spark, tables, root)
    done = latest_run(spark, root)
    # A later run that stopped after one table: no manifest was written.
    spark.range(3).write.parquet(os.path.join(root, "99999999T999999999999-stopped", "province_dim"))
    assert latest_run(spark, root) == done
    assert read_snapshot(spark, root)["province_dim"].count() == read_snapshot(spark, root, done)["province_dim"].count()


def test_model_fails_on_census_text_in_data_rows(spark, scratch_dir):
    import pytest

    with pytest.raises(Exception, match="not integer text"):
        jobs.build_model_job(spark, data_dir("odd"), os.path.join(scratch_dir, "model"))


def test_run_all_reports_writes_eight_ordered_csv_folders(spark, scratch_dir):
    tables = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "reports")
    written = jobs.run_all_reports_job(spark, tables, out)
    _, want = duckdb_rows(tables, model_sql.RUN_ALL_REPORTS_SQL)
    assert _rows(written) == multiset(want)
    names = [r["name"] for r in written.collect()]
    for name in names:
        files = glob.glob(os.path.join(out, name, "*.csv"))
        assert len(files) == 1, name
    # Report 3 in its file: index 0.. in the stated order.
    totals_file = glob.glob(os.path.join(out, "report_department_totals", "*.csv"))[0]
    with open(totals_file, encoding="utf-8") as f:
        lines = f.read().splitlines()
    assert lines[0] == ",province,department,department_id,schools,centres,pop_total"
    schools = [int(line.rsplit(",", 3)[1]) for line in lines[1:]]
    assert [int(line.split(",", 1)[0]) for line in lines[1:]] == list(range(len(lines) - 1))
    assert schools == sorted(schools, reverse=True)


def test_report_csv_export_reads_back_in_report_order(spark, scratch_dir):
    tables = data_dir("sf0.01")
    back = jobs.report_csv_export_job(spark, tables, os.path.join(scratch_dir, "csv"))
    report = reports.report_department_totals(jobs._inputs(spark, tables))
    got = [tuple(r) for r in back.collect()]
    assert [g[0] for g in got] == list(range(len(got)))
    assert multiset([g[1:] for g in got]) == _rows(report)
    keys = [(-g[4], -g[5], g[1], g[2], g[3]) for g in got]
    assert keys == sorted(keys)


def test_sql_over_model_chains_statements(spark, scratch_dir):
    tables = data_dir("sf0.001")
    got = jobs.sql_over_model_job(spark, tables, os.path.join(scratch_dir, "model"))
    assert got.columns == ["province_id", "province", "level", "listings", "people"]
    levels = {r["level"] for r in got.collect()}
    assert levels <= {"jardin", "primaria", "secundaria"}
    bridge = jobs.school_level_bridge_job(spark, tables).count()
    assert got.agg(F.sum("listings")).first()[0] <= bridge


def test_approximate_quartiles_stay_within_rank_bounds(spark):
    tables = data_dir("sf0.01")
    approx = {r["province"]: r for r in jobs.school_distribution_approx_job(spark, tables).collect()}
    exact = {r["province"]: r for r in jobs.school_distribution_job(spark, tables).collect()}
    totals = jobs.report_department_totals_job(spark, tables).collect()
    assert set(approx) == set(exact)
    for province, row in approx.items():
        values = sorted(float(t["schools"]) for t in totals if t["province"] == province)
        n = len(values)
        assert row["n"] == exact[province]["n"] == n
        assert math.isclose(row["mean"], exact[province]["mean"])
        assert row["q1"] <= row["median"] <= row["q3"]
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (province, name)
        iqr = row["q3"] - row["q1"]
        inside = [v for v in values if row["q1"] - 1.5 * iqr <= v <= row["q3"] + 1.5 * iqr]
        assert row["whisker_low"] == min(row["q1"], min(inside))
        assert row["whisker_high"] == max(row["q3"], max(inside))
        assert row["outliers"] == sum(1 for v in values if v < row["whisker_low"] or v > row["whisker_high"])


def test_census_bands_are_hash_aggregated_before_the_name_min(spark):
    # The aggregate over tidy census rows must be a hash aggregate keyed on
    # department and name; the sort-based text min may only read its output.
    plan = jobs.population_wide_job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    per_name = [i for i, line in enumerate(lines) if re.search(r"HashAggregate\(keys=\[department_id#\d+L, department#\d+\]", line)]
    by_department = [i for i, line in enumerate(lines) if re.search(r"SortAggregate\(key=\[department_id#\d+L\]", line)]
    assert per_name and by_department
    assert max(by_department) < min(per_name)


def test_census_block_totals_on_hand_built_sheets(spark):
    # Made-up census sheets: a block that adds up, one whose printed total
    # is off, one without a total, an area printed twice, rows above the
    # first marker and a summary block that must be left out.
    rows = [
        ("a.xlsx", 0, None, "Title", None, None),
        ("a.xlsx", 1, None, "7", "9", None),
        ("a.xlsx", 2, None, "AREA # 06001", "Uno", None),
        ("a.xlsx", 3, None, "Edad", "Casos", "%"),
        ("a.xlsx", 4, None, "0", "5", None),
        ("a.xlsx", 5, None, "1", "6", None),
        ("a.xlsx", 6, None, "Total", "11", "100,00"),
        ("a.xlsx", 7, None, None, None, None),
        ("a.xlsx", 8, None, "AREA # 06002", "Dos", None),
        ("a.xlsx", 9, None, "0", "3", None),
        ("a.xlsx", 10, None, "Total", "4", None),
        ("a.xlsx", 11, None, "RESUMEN", None, None),
        ("a.xlsx", 12, None, "0", "100", None),
        ("a.xlsx", 13, None, "Total", "100", None),
        ("b.xlsx", 0, None, "AREA # 06001", None, None),
        ("b.xlsx", 1, None, "0", "2", None),
        ("b.xlsx", 2, None, "1", "2", None),
    ]
    cells = spark.createDataFrame(rows, "source string, pos long, c0 string, c1 string, c2 string, c3 string")
    got = {
        (r["source"], r["block_pos"]): tuple(r)[2:]
        for r in census.census_block_totals(cells, bucket_rows=3).collect()
    }
    assert got == {
        ("a.xlsx", 2): (6001, "Uno", 2, 11, 11, 1, 0, True),
        ("a.xlsx", 8): (6002, "Dos", 1, 3, 4, 1, 0, False),
        ("b.xlsx", 0): (6001, None, 2, 4, None, 0, 0, False),
    }


def test_centre_mail_quality_on_hand_built_cells(spark):
    # Made-up mail cells: a usable address, two addresses split by a
    # no-break space, only malformed tokens, a blank cell, NULL, and an
    # unknown department.
    rows = [
        (1, "info@villa.gob"),
        (1, "a@uno.org b@dos.org"),
        (1, "sin-correo www.villa.gob"),
        (1, "   "),
        (1, None),
        (None, "x@y.com otro"),
    ]
    centres = spark.createDataFrame(rows, "department_id long, mail string")
    got = {r["department_id"]: tuple(r)[1:] for r in directory.centre_mail_quality(centres).collect()}
    assert got == {1: (5, 2, 1, 2, 3), 0: (1, 1, 0, 0, 1)}
