"""The normalisation job: three raw inputs to the nine model tables.

Shared intermediates (department populations and keyed centres) are written
once inside the run folder and read back, which cuts their lineage: the
census window and the centre numbering run once however many tables use
them, and a lost executor recomputes from those files, not from the raw
inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.functions.codes import floor_or_zero
from comarca.plans import census, directory, registry
from comarca.plans.reports import ReportInputs, department_dim
from comarca.sources.snapshots import write_snapshot, write_tables
from comarca.sources.workspace import new_run_id

MODEL_TABLE_NAMES = (
    "province_dim",
    "department_dim",
    "population_long",
    "centre_table",
    "mail_dim",
    "centre_mail_bridge",
    "school_table",
    "level_lookup",
    "school_level_bridge",
)


def report_inputs(cells: DataFrame, registry_rows: DataFrame, centres: DataFrame) -> ReportInputs:
    """Report inputs straight from the raw inputs (no key numbering: reports
    only count per department)."""
    tidy = census.census_tidy(cells)
    levels = registry.school_levels(registry_rows)
    return ReportInputs(
        population=census.population_wide(tidy),
        provinces=directory.province_dim(centres),
        schools=registry.school_table(registry_rows).select("department_id"),
        school_levels=levels.select("department_id", "level_id"),
        centres=directory.centre_facts(centres),
        links=directory.department_links(centres),
    )


def build_model(
    spark: SparkSession, cells: DataFrame, registry_rows: DataFrame, centres: DataFrame, root: str
) -> tuple[str, DataFrame]:
    """Write the model tables as a new snapshot under ``root``.

    Returns the run id and the manifest (name, rows) in table order. A run
    stopped part way leaves no manifest, so readers keep the previous run.
    """
    run = new_run_id()
    work = f"{root.rstrip('/')}/{run}/_work"

    keyed = directory.keyed_centres(centres.select("source", "pos", "department_id", "capacity", "mail"))
    shared = {
        "population_wide": census.population_wide(census.census_tidy(cells)),
        "keyed_centres": keyed.select(
            "centre_id",
            F.coalesce(F.col("department_id"), F.lit(0)).cast("bigint").alias("department_id"),
            floor_or_zero(F.col("capacity")).alias("capacity"),
            "mail",
        ),
    }
    paths = {name: f"{work}/{name}" for name in shared}
    write_tables(spark, paths, shared)
    population = spark.read.parquet(paths["population_wide"])
    keyed_back = spark.read.parquet(paths["keyed_centres"])

    tables = {
        "province_dim": directory.province_dim(centres),
        "department_dim": lambda t: department_dim(population, t["province_dim"]),
        "population_long": census.population_long(population),
        "centre_table": keyed_back.select("centre_id", "department_id", "capacity"),
        "mail_dim": directory.mail_dim(keyed_back),
        "centre_mail_bridge": directory.centre_mail_bridge_from_keyed(keyed_back),
        "school_table": registry.school_table(registry_rows),
        "level_lookup": registry.level_lookup(spark),
        "school_level_bridge": registry.school_level_bridge(registry_rows),
    }
    return run, write_snapshot(spark, root, tables, run_id=run)


def report_inputs_from_model(
    tables: dict[str, DataFrame], registry_rows: DataFrame, centres: DataFrame
) -> ReportInputs:
    """Report inputs that reuse the written model where it carries them.

    Populations and provinces come from the model. Level counts come from
    the registry listings themselves: the bridge holds school ids only, and
    a repeated id would multiply pairs in a join back to the school table.
    """
    long = tables["population_long"]
    dims = tables["department_dim"].select("department_id", "province_id", "department").distinct()
    population = dims.join(census.population_wide_from_long(long), "department_id", "inner").select(
        "province_id", "department_id", "department", "pop_kindergarten", "pop_primary", "pop_secondary", "pop_total"
    )
    centre_rows = tables["centre_table"]
    bridge = tables["centre_mail_bridge"]
    links = bridge.join(centre_rows.select("centre_id", "department_id"), "centre_id", "inner").select(
        "department_id", "mail"
    )
    return ReportInputs(
        population=population,
        provinces=tables["province_dim"],
        schools=tables["school_table"].select("department_id"),
        school_levels=registry.school_levels(registry_rows).select("department_id", "level_id"),
        centres=centre_rows.select("department_id", "capacity"),
        links=links,
    )
