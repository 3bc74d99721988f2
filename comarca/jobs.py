"""Runnable jobs: each reads the raw tables from a folder and returns a
DataFrame (or writes its outputs and returns what it wrote).

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``census_cells.parquet``, ``school_registry.parquet`` and
``culture_centres.parquet``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca import config as C
from comarca.plans import census, directory, linkage, planning, registry, reports, revisions
from comarca.plans.checks import model_key_checks
from comarca.plans.sql import run_statements
from comarca.plans.model import build_model, report_inputs, report_inputs_from_model
from comarca.sources import tables
from comarca.sources.ingest import read_census_workbooks, read_centres_csv, read_school_workbooks
from comarca.sources.report_csv import read_report_csv, write_report_csv
from comarca.sources.snapshots import read_snapshot, write_tables
from comarca.sources.workspace import new_folder


def _cells(spark, d):
    return tables.census_cells(spark, d)


def _registry(spark, d):
    return tables.school_registry(spark, d)


def _centres(spark, d):
    return tables.culture_centres(spark, d)


def _inputs(spark, d) -> reports.ReportInputs:
    return report_inputs(_cells(spark, d), _registry(spark, d), _centres(spark, d))


def _wide(spark, d) -> DataFrame:
    return census.population_wide(census.census_tidy(_cells(spark, d)))


# Census -------------------------------------------------------------------


def census_tidy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.census_tidy(_cells(spark, tables_dir))


def census_tidy_limit_job(spark: SparkSession, tables_dir: str, n: int = C.CENSUS_ROW_CUT) -> DataFrame:
    return census.census_tidy_limit(_cells(spark, tables_dir), n)


def census_section_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.census_section_labels(_cells(spark, tables_dir))


def census_block_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.census_block_totals(_cells(spark, tables_dir))


def census_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.census_name_variants(_cells(spark, tables_dir))


def population_wide_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wide(spark, tables_dir)


def population_wide_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.population_wide_all(census.census_tidy(_cells(spark, tables_dir)))


def population_long_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.population_long(_wide(spark, tables_dir))


def population_by_province_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.population_by_province(_wide(spark, tables_dir))


def census_revision_effects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.revision_effects(_cells(spark, tables_dir), tables.census_revisions(spark, tables_dir))


def census_code_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tidy = census.census_tidy(_cells(spark, tables_dir))
    return linkage.code_corrections(tidy, _registry(spark, tables_dir), _centres(spark, tables_dir))


def age_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.age_profile(census.census_tidy(_cells(spark, tables_dir)))


def population_without_province_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.population_without_province(
        _wide(spark, tables_dir), directory.province_dim(_centres(spark, tables_dir))
    )


# Directory ----------------------------------------------------------------


def province_dim_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory.province_dim(_centres(spark, tables_dir))


def department_dim_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.department_dim(_wide(spark, tables_dir), directory.province_dim(_centres(spark, tables_dir)))


def department_dim_wide_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.department_dim_wide(_wide(spark, tables_dir), directory.province_dim(_centres(spark, tables_dir)))


def centre_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory.centre_table(_centres(spark, tables_dir))


def mail_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory.mail_tokens(_centres(spark, tables_dir))


def mail_dim_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory.mail_dim(_centres(spark, tables_dir))


def mail_dim_v1_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory.mail_dim(_centres(spark, tables_dir), first_label_rule=True)


def centre_mail_bridge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory.centre_mail_bridge(_centres(spark, tables_dir))


def mail_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory.mail_rejects(_centres(spark, tables_dir))


def shared_mail_addresses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory.shared_mail_addresses(_centres(spark, tables_dir))


def domain_link_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory.domain_link_counts(_centres(spark, tables_dir))


def centre_repeat_listings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory.centre_repeat_listings(_centres(spark, tables_dir))


def centre_seats_by_department_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory.centre_seats_by_department(_centres(spark, tables_dir))


def centre_mail_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory.centre_mail_quality(_centres(spark, tables_dir))


def centre_department_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linkage.department_repair(census.census_tidy(_cells(spark, tables_dir)), _centres(spark, tables_dir))


def centre_contact_list_job(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """The directory's mailing list. Pieces of mail cells that are no address are
    written with their source and position to ``rejects_dir``, by default a fresh
    folder under the session's shared checkpoint folder."""
    pieces = directory.mail_pieces(_centres(spark, tables_dir))
    rejects = pieces.where("NOT usable").select("source", "pos", F.col("mail").alias("piece"))
    rejects.write.mode("errorifexists").parquet(rejects_dir or new_folder(spark, "mail-pieces-rejected"))
    return directory.contact_list(pieces)


# Registry -----------------------------------------------------------------


def school_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.school_table(_registry(spark, tables_dir))


def school_table_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.school_table_flags(_registry(spark, tables_dir))


def school_level_bridge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.school_level_bridge(_registry(spark, tables_dir))


def school_id_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.school_id_repeats(_registry(spark, tables_dir))


def schools_by_province_level_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.schools_by_province_level(_registry(spark, tables_dir))


# Reports ------------------------------------------------------------------


def report_schools_by_level_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_schools_by_level(_inputs(spark, tables_dir))


def report_large_centres_job(
    spark: SparkSession, tables_dir: str, threshold: int = C.LARGE_CENTRE_SEATS
) -> DataFrame:
    return reports.report_large_centres(_inputs(spark, tables_dir), threshold)


def report_department_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_department_totals(_inputs(spark, tables_dir))


def report_department_totals_nulls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_department_totals(_inputs(spark, tables_dir), zero_fill=False)


def report_department_totals_v1_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_department_totals_v1(_inputs(spark, tables_dir))


def report_mail_domain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_mail_domain(_inputs(spark, tables_dir))


def report_mail_domain_mode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_mail_domain(_inputs(spark, tables_dir), pick="mode")


def report_mail_domain_v1_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_mail_domain(_inputs(spark, tables_dir), first_label_rule=True)


def _totals(spark, d) -> DataFrame:
    return reports.department_totals(_inputs(spark, d))


def _report1(spark, d) -> DataFrame:
    return reports.schools_by_level(_inputs(spark, d))


def centres_by_province_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.centres_by_province(_totals(spark, tables_dir))


def province_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.province_totals(_totals(spark, tables_dir))


def school_population_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.school_population_trend(_report1(spark, tables_dir))


def school_trend_by_province_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.school_trend_by_province(_report1(spark, tables_dir))


def level_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.level_rates(_report1(spark, tables_dir))


def level_coverage_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.level_coverage_gaps(_report1(spark, tables_dir))


def school_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.school_distribution(_totals(spark, tables_dir))


def school_distribution_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.school_distribution(_totals(spark, tables_dir), approx=True)


def school_distribution_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.school_distribution_outliers(_totals(spark, tables_dir))


def per_capita_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.per_capita_rates(_totals(spark, tables_dir))


def per_capita_rates_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.per_capita_rates(_totals(spark, tables_dir), with_centres_only=False)


def department_coverage_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.department_coverage_gaps(_totals(spark, tables_dir))


def registry_sector_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.registry_sector_mix(_inputs(spark, tables_dir), registry.sector_counts(_registry(spark, tables_dir)))


def centre_management_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.centre_management_mix(_inputs(spark, tables_dir), directory.management_counts(_centres(spark, tables_dir)))


def centre_capacity_bands_job(spark: SparkSession, tables_dir: str, threshold: int = C.LARGE_CENTRE_SEATS) -> DataFrame:
    return reports.centre_capacity_bands(_inputs(spark, tables_dir), directory.capacity_bands(_centres(spark, tables_dir), threshold))


def large_centre_access_job(spark: SparkSession, tables_dir: str, threshold: int = C.LARGE_CENTRE_SEATS) -> DataFrame:
    places = directory.centre_positions(_centres(spark, tables_dir))
    return reports.large_centre_access(_inputs(spark, tables_dir), places, threshold)


def centre_school_relation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.centre_school_relation(_totals(spark, tables_dir))


def orphan_listings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    centres = _centres(spark, tables_dir)
    dims = reports.department_dim(_wide(spark, tables_dir), directory.province_dim(centres))
    return reports.orphan_listings(
        dims, registry.school_table(_registry(spark, tables_dir)), directory.centre_facts(centres)
    )


def report_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tidy, centres = census.census_tidy(_cells(spark, tables_dir)), _centres(spark, tables_dir)
    listings = registry.all_listings(_registry(spark, tables_dir))
    return planning.report_reconciliation(tidy, directory.province_dim(centres), listings, directory.centre_facts(centres))


def school_demand_outlook_job(spark: SparkSession, tables_dir: str, years: int = 5) -> DataFrame:
    return planning.school_demand_outlook(_inputs(spark, tables_dir), census.census_tidy(_cells(spark, tables_dir)), years)


# Whole jobs ---------------------------------------------------------------


def build_model_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the nine model tables as a new snapshot; return (name, rows).

    ``out_dir`` defaults to a fresh folder under the session's shared
    checkpoint folder.
    """
    root = out_dir or new_folder(spark, "model")
    _, manifest = build_model(spark, _cells(spark, tables_dir), _registry(spark, tables_dir), _centres(spark, tables_dir), root)
    return manifest


def model_key_checks_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the model, then count the rows that break each key and reference."""
    root = out_dir or new_folder(spark, "model")
    run, _ = build_model(spark, _cells(spark, tables_dir), _registry(spark, tables_dir), _centres(spark, tables_dir), root)
    return model_key_checks(read_snapshot(spark, root, run))


def reports_from_deliveries(spark: SparkSession, directory_dir: str, registry_dir: str, census_dir: str) -> DataFrame:
    """The figures of the four department reports, straight from the files that
    the offices deliver under their original headers.

    Each delivery is read once: its columns are written as a table, as the
    reports count the listings several times and decoding workbooks is slow.
    A delivery without a needed header fails before anything is counted.
    """
    delivered = {
        "census_cells": read_census_workbooks(spark, census_dir),
        "school_registry": read_school_workbooks(spark, registry_dir, headers=C.REGISTRY_HEADERS, columns=tuple(C.REGISTRY_HEADERS)),
        "culture_centres": read_centres_csv(spark, directory_dir, C.DIRECTORY_HEADERS, tuple(C.DIRECTORY_HEADERS)),
    }
    root = new_folder(spark, "deliveries")
    paths = {name: f"{root}/{name}" for name in delivered}
    write_tables(spark, paths, delivered)
    cells, schools, centres = (spark.read.schema(delivered[name].schema).parquet(path) for name, path in paths.items())
    return reports.department_figures(report_inputs(cells, schools, centres))


def run_all_reports_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the model, then write the four reports and four chart datasets
    as headed CSV folders with a leading index; return (name, rows).

    The department totals and report 1 feed several outputs, so each is
    written once as a work table and read back.
    """
    root = out_dir or new_folder(spark, "reports")
    model_root = f"{root}/model"
    registry_rows, centres = _registry(spark, tables_dir), _centres(spark, tables_dir)
    run, _ = build_model(spark, _cells(spark, tables_dir), registry_rows, centres, model_root)
    inp = report_inputs_from_model(read_snapshot(spark, model_root, run), registry_rows, centres)

    work = {"report_department_totals": reports.department_totals(inp), "report_schools_by_level": reports.schools_by_level(inp)}
    paths = {name: f"{root}/_work/{name}" for name in work}
    write_tables(spark, paths, work)
    totals = spark.read.parquet(paths["report_department_totals"])
    report1 = spark.read.parquet(paths["report_schools_by_level"])

    trend_order = (*reports.MAIL_DOMAIN_ORDER, "level")
    outputs = (
        ("report_schools_by_level", report1, reports.SCHOOLS_BY_LEVEL_ORDER),
        ("report_large_centres", reports.report_large_centres(inp), reports.LARGE_CENTRES_ORDER),
        ("report_department_totals", totals, reports.TOTALS_ORDER),
        ("report_mail_domain", reports.report_mail_domain(inp), reports.MAIL_DOMAIN_ORDER),
        ("centres_by_province", reports.centres_by_province(totals), reports.CENTRES_BY_PROVINCE_ORDER),
        ("school_population_trend", reports.school_population_trend(report1), trend_order),
        ("school_distribution", reports.school_distribution(totals), ("province",)),
        ("per_capita_rates", reports.per_capita_rates(totals), ("department", "department_id")),
    )

    def export(name: str, df: DataFrame, order: tuple[str, ...]) -> tuple[str, int]:
        path = f"{root}/{name}"
        write_report_csv(df, path, reports.sort_columns(order))
        return name, read_report_csv(spark, path, df.schema).count()

    # Each export is a small job; submitting them from several driver
    # threads lets the scheduler run them side by side.
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        rows = list(pool.map(lambda o: export(*o), outputs))
    return spark.createDataFrame(rows, "name string, rows bigint")


def report_csv_export_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write report 3 as an indexed CSV and return the file read back."""
    path = out_dir or new_folder(spark, "report_department_totals_csv")
    report = reports.report_department_totals(_inputs(spark, tables_dir))
    write_report_csv(report, path, reports.sort_columns(reports.TOTALS_ORDER))
    return read_report_csv(spark, path, report.schema)


def sql_over_model_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the model, register its tables as views and run a chain of ad
    hoc statements: listings per level and province share of mainstream
    schools, where the second statement reads the first one's result."""
    root = out_dir or new_folder(spark, "model")
    run, _ = build_model(spark, _cells(spark, tables_dir), _registry(spark, tables_dir), _centres(spark, tables_dir), root)
    model = read_snapshot(spark, root, run)
    return run_statements(spark, model, EXAMPLE_STATEMENTS)


EXAMPLE_STATEMENTS = (
    (
        "levels_per_department",
        """
        SELECT s.department_id, l.level, COUNT(*) AS listings
        FROM school_table s
        JOIN (SELECT DISTINCT school_id, level_id FROM school_level_bridge) b ON s.school_id = b.school_id
        JOIN level_lookup l ON l.level_id = b.level_id
        GROUP BY s.department_id, l.level
        """,
    ),
    (
        "levels_per_province",
        """
        SELECT d.province_id, p.province, v.level, SUM(v.listings) AS listings,
               SUM(pl.people) AS people
        FROM levels_per_department v
        JOIN department_dim d ON d.department_id = v.department_id
        JOIN province_dim p ON p.province_id = d.province_id
        LEFT JOIN population_long pl ON pl.department_id = v.department_id AND pl.band = 'total'
        GROUP BY d.province_id, p.province, v.level
        """,
    ),
)

