"""Rules of the census clean-up on small hand-built sheets, made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from comarca.operators.stats import box_summary
from comarca.plans import census
from comarca.schemas import CENSUS_CELLS
from comarca.sources.report_csv import read_report_csv, write_report_csv

from .workbooks import write


def sheet(spark, *rows):
    cells = [("s.xlsx", i, None, c1, c2, None) for i, (c1, c2) in enumerate(rows)]
    return spark.createDataFrame(cells, CENSUS_CELLS)


def test_marker_without_digits_after_the_summary_is_ignored(spark):
    cells = sheet(spark, ("AREA # 06427", "Villa"), ("3", "10"), ("RESUMEN", None), ("AREA", "x"), ("4", "1"))
    assert [tuple(r) for r in census.census_tidy(cells).collect()] == [(6427, "Villa", 3, 10)]


def test_count_with_a_line_break_fails_the_job(spark):
    cells = sheet(spark, ("AREA # 06427", "Villa"), ("3", "10\n"))
    with pytest.raises(Exception, match="not integer text"):
        census.census_tidy(cells).collect()
    with pytest.raises(Exception, match="not integer text"):
        census.census_tidy(cells).select("department_id").distinct().collect()


def test_negative_age_is_in_no_band(spark):
    cells = sheet(spark, ("AREA # 06427", "Villa"), ("-1", "7"), ("0", "10"), ("5", "20"), ("13", "30"))
    bands = census.band_partials(census.census_tidy(cells)).first()
    assert (bands["_people_kindergarten"], bands["pop_total"]) == (10, 67)


def test_block_totals_count_unreadable_cells(spark):
    cells = sheet(spark, ("AREA # 06427", "Villa"), ("3", "10"), ("4", "1O"), ("Total", "10"))
    row = census.census_block_totals(cells).first()
    assert (row.counted, row.printed, row.unreadable, row.adds_up) == (10, 10, 1, False)


def test_exported_report_with_line_breaks_reads_back(spark, scratch_dir):
    report = spark.createDataFrame([('a\nb "c"', 1), (" d ", 2), ("e", 3)], "name string, n long")
    path = os.path.join(scratch_dir, "report")
    write_report_csv(report, path, [F.col("n").desc()])
    assert [tuple(r)[1:] for r in read_report_csv(spark, path, report.schema).collect()] == [("e", 3), (" d ", 2), ('a\nb "c"', 1)]


def test_box_numbers_with_one_outlier_and_with_equal_values(spark):
    values = [("a", v) for v in (1, 2, 3, 4, 5, 100)] + [("b", 7)] * 4
    found = {r.g: r for r in box_summary(spark.createDataFrame(values, "g string, v long"), ["g"], "v").collect()}
    assert (found["a"].q1, found["a"].q3, found["a"].n, found["a"].outliers) == (2.25, 4.75, 6, 1)
    assert (found["b"].q1, found["b"].q3, found["b"].outliers) == (7.0, 7.0, 0)


def test_names_are_mended_once_per_printed_name(spark, capsys):
    # Made-up rows: one department under two spellings, and one capital district.
    rows = [(6427, " Villa ", 4, 1), (6427, "Villa", 4, 2), (6427, "Villa", 7, None), (2007, "Comuna 1", 13, 5)]
    bands = census.band_partials(spark.createDataFrame(rows, "department_id long, department string, age long, people long"))
    found = {r["department_id"]: (r["department"], r["pop_total"]) for r in bands.collect()}
    assert len(found) == 2 and found[6427] == ("Villa", 3)
    bands.explain()
    plan = capsys.readouterr().out
    assert "regexp_replace" not in plan[plan.rindex("HashAggregate") :]
