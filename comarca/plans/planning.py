"""Follow-ups on whole inputs: where every person and listing ends up, and how
many children the coming years bring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca import config as C
from comarca.plans.census import population_wide, population_wide_all, recoded
from comarca.plans.reports import ReportInputs, level_rows, schools_by_level


def report_reconciliation(tidy: DataFrame, provinces: DataFrame, schools: DataFrame, centres: DataFrame) -> DataFrame:
    """(kind, outcome, departments, amount): how many people, schools and centres
    reach the reports, and why the others don't.

    ``schools`` has department_id and mainstream for every listing, ``centres``
    department_id. Listings are counted per department before they meet the
    census departments.
    """
    complete = population_wide(tidy).select("department_id", F.lit(True).alias("complete"))
    named = provinces.select("province_id", F.lit(True).alias("named")).distinct()
    census = population_wide_all(tidy).join(complete, "department_id", "left").join(named, "province_id", "left")
    outcome = F.when(F.col("complete") & F.col("named"), "reported").when(F.col("complete"), "no province").otherwise("missing band")
    census = census.select("department_id", outcome.alias("outcome"), "pop_total")

    listings = schools.select(F.lit("schools").alias("kind"), "department_id", "mainstream")
    listings = listings.union(centres.select(F.lit("centres"), "department_id", F.lit(True)))
    listings = listings.groupBy("kind", "department_id", "mainstream").agg(F.count(F.lit(1)).alias("amount"))
    reached = F.when(~F.col("mainstream"), "not mainstream").otherwise(F.coalesce("outcome", F.lit("unknown department")))
    listings = listings.join(census, "department_id", "left").select("kind", reached.alias("outcome"), "department_id", "amount")
    people = census.select(F.lit("people").alias("kind"), "outcome", "department_id", F.col("pop_total").alias("amount"))
    return people.union(listings).groupBy("kind", "outcome").agg(
        F.count_distinct("department_id").alias("departments"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount")
    )


def school_demand_outlook(inp: ReportInputs, tidy: DataFrame, years: int = 5) -> DataFrame:
    """Children of primary and secondary age per report department in each of the
    coming ``years``, beside today's schools of that level.

    Everyone grows a year older each year; births, deaths and moves are left out,
    so years beyond the age at which primary school begins are refused.
    """
    lowest = [0] + [upper + 1 for upper, _ in C.AGE_BANDS]
    if not 0 <= years <= lowest[1]:
        raise ValueError(f"years must be from 0 to {lowest[1]}")
    levels = [(level, low, upper) for (level, _, _), low, (upper, _) in zip(C.TREND_LEVELS, lowest, C.AGE_BANDS)][1:]
    # sums by condition, as a filter on the ages would also meet the sheets' headings
    asked = [(level, year, low - year, high - year) for level, low, high in levels for year in range(years + 1)]
    sums = [F.sum(F.when(F.col("age").between(a, b), F.col("people"))).alias(f"{level}_{year}") for level, year, a, b in asked]
    rows = [F.struct(F.lit(level).alias("level"), F.lit(year).alias("year"), F.col(f"{level}_{year}").alias("children")) for level, year, _, _ in asked]
    ahead = recoded(tidy).groupBy("department_id").agg(*sums).select("department_id", F.explode(F.array(*rows)).alias("r")).select("department_id", "r.*")

    now = level_rows(schools_by_level(inp)).where(F.col("level").isin([n for n, _, _ in levels])).dropDuplicates(["department_id", "level"])
    now = now.withColumn("year", F.explode(F.sequence(F.lit(0), F.lit(years))))
    children = F.coalesce("children", F.lit(0))
    return now.join(ahead, ["department_id", "level", "year"], "left").select(
        "department_id",
        "department",
        "level",
        F.col("year").cast("bigint").alias("year"),
        children.alias("children"),
        "schools",
        F.when(F.col("schools") > 0, children / F.col("schools")).alias("children_per_school"),
    )
