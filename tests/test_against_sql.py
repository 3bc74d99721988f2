"""Each job against its SQL statement, run by DuckDB over the same tables.

Results are compared as multisets (doubles rounded to 6 places) with the
same column names, on the regular tables and on the small tables with
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comarca import jobs
from comarca.plans import directory, registry, reports
from comarca.plans.model import report_inputs
from comarca.sources import tables
from comarca.plans import reports_sql as ps

from .compare import diff, duckdb_rows, multiset
from .conftest import data_dir


def _check(spark, tables_dir, job, sql):
    df = job(spark, tables_dir)
    got = [tuple(r) for r in df.collect()]
    cols, want = duckdb_rows(tables_dir, sql)
    assert df.columns == cols
    assert multiset(got) == multiset(want), diff(got, want)


REPORTS_OVER_ODD_LISTINGS = {
    "report_schools_by_level": (reports.report_schools_by_level, ps.REPORT_SCHOOLS_BY_LEVEL_SQL),
    "report_large_centres": (reports.report_large_centres, ps.REPORT_LARGE_CENTRES_SQL),
    "report_department_totals": (reports.report_department_totals, ps.REPORT_DEPARTMENT_TOTALS_SQL),
    "report_mail_domain": (reports.report_mail_domain, ps.REPORT_MAIL_DOMAIN_SQL),
    "department_figures": (reports.department_figures, ps.DEPARTMENT_FIGURES_SQL),
}


@pytest.mark.parametrize("name", sorted(REPORTS_OVER_ODD_LISTINGS))
def test_reports_over_odd_listings_match_sql(spark, name):
    # A clean census with the registry and directory that carry NULLs,
    # repeated rows and repeated keys.
    folders = {"census_cells": data_dir("sf0.01"), "school_registry": data_dir("odd"), "culture_centres": data_dir("odd")}
    inp = report_inputs(
        tables.census_cells(spark, folders["census_cells"]),
        tables.school_registry(spark, folders["school_registry"]),
        tables.culture_centres(spark, folders["culture_centres"]),
    )
    plan, sql = REPORTS_OVER_ODD_LISTINGS[name]
    df = plan(inp)
    got = [tuple(r) for r in df.collect()]
    cols, want = duckdb_rows(folders, sql)
    assert df.columns == cols
    assert multiset(got) == multiset(want), diff(got, want)


def test_sector_mix_over_odd_registry_matches_sql(spark):
    # NULL sectors and area types, repeated listings and repeated ids in the
    # registry, over a clean census.
    folders = {"census_cells": data_dir("sf0.01"), "school_registry": data_dir("odd"), "culture_centres": data_dir("odd")}
    school_rows = tables.school_registry(spark, folders["school_registry"])
    inp = report_inputs(
        tables.census_cells(spark, folders["census_cells"]), school_rows, tables.culture_centres(spark, folders["culture_centres"])
    )
    df = reports.registry_sector_mix(inp, registry.sector_counts(school_rows))
    got = [tuple(r) for r in df.collect()]
    cols, want = duckdb_rows(folders, ps.REGISTRY_SECTOR_MIX_SQL)
    assert df.columns == cols
    assert multiset(got) == multiset(want), diff(got, want)
    assert any(r[3] is None or r[4] is None for r in got)


def test_sector_mix_adds_up_to_report_three(spark):
    folder = data_dir("sf0.01")
    mix = jobs.registry_sector_mix_job(spark, folder).groupBy("department_id").agg(
        F.sum("schools").alias("schools"), F.sum("share").alias("share")
    )
    totals = {r["department_id"]: r["schools"] for r in jobs.report_department_totals_job(spark, folder).collect()}
    rows = mix.collect()
    assert rows
    for r in rows:
        assert r["schools"] == totals[r["department_id"]]
        assert abs(r["share"] - 1.0) < 1e-9


def test_management_mix_over_odd_directory_matches_sql(spark):
    # NULL management and capacity, repeated listings and unknown
    # departments in the directory, over a clean census.
    folders = {"census_cells": data_dir("sf0.01"), "school_registry": data_dir("odd"), "culture_centres": data_dir("odd")}
    centre_rows = tables.culture_centres(spark, folders["culture_centres"])
    inp = report_inputs(
        tables.census_cells(spark, folders["census_cells"]), tables.school_registry(spark, folders["school_registry"]), centre_rows
    )
    df = reports.centre_management_mix(inp, directory.management_counts(centre_rows))
    got = [tuple(r) for r in df.collect()]
    cols, want = duckdb_rows(folders, ps.CENTRE_MANAGEMENT_MIX_SQL)
    assert df.columns == cols
    assert multiset(got) == multiset(want), diff(got, want)


def test_management_mix_adds_up_to_report_three(spark):
    folder = data_dir("sf0.01")
    mix = jobs.centre_management_mix_job(spark, folder).groupBy("department_id").agg(
        F.sum("centres").alias("centres"), F.sum("share").alias("share")
    )
    totals = {r["department_id"]: r["centres"] for r in jobs.report_department_totals_job(spark, folder).collect()}
    rows = mix.collect()
    assert rows
    for r in rows:
        assert r["centres"] == totals[r["department_id"]]
        assert abs(r["share"] - 1.0) < 1e-9
