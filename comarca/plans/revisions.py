"""Census sheets that are delivered again with corrections.

A correction is the whole sheet again, under a higher edition number. A sheet
counts once, with the rows of its newest edition; the first delivery counts as
edition 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comarca import config as C
from comarca.plans import census

FIRST_EDITION = 1


def newest_editions(revisions: DataFrame) -> DataFrame:
    """(source, edition): the newest edition of every corrected sheet."""
    return revisions.groupBy("source").agg(F.max("edition").alias("edition"))


def newest_rows(revisions: DataFrame) -> DataFrame:
    """The rows of each corrected sheet's newest edition, as census cells."""
    return revisions.join(newest_editions(revisions), ["source", "edition"], "left_semi").drop("edition")


def current_cells(cells: DataFrame, revisions: DataFrame) -> DataFrame:
    """Census cells with every corrected sheet replaced whole by its newest
    edition; a sheet known only by corrections counts as well."""
    kept = cells.join(newest_editions(revisions), "source", "left_anti")
    return kept.unionByName(newest_rows(revisions))


def sheet_partials(deliveries: DataFrame) -> DataFrame:
    """Band partials per delivery (source, edition) and department.

    Each delivery also gives one row without a department, so that an edition
    in which no area is left still takes the place of the one before it.
    """
    # An edition is labelled as a sheet of its own, told apart by its number.
    sheets = deliveries.withColumn("source", F.concat_ws("/", F.col("edition").cast("string"), "source")).drop("edition")
    number, name = F.regexp_extract("source", "^([0-9]+)/", 1).cast("bigint"), F.regexp_replace("source", "^[0-9]+/", "")
    partials = census.band_partials(census.census_tidy_positions(sheets), "source").withColumns({"edition": number, "source": name})
    marks = deliveries.select("source", "edition").distinct()
    return partials.unionByName(marks, allowMissingColumns=True)


def newest_partials(partials: DataFrame) -> DataFrame:
    """The partials of each sheet's newest edition; of an edition that arrived
    more than once, those that ``arrived`` last."""
    delivery = F.struct("edition", "arrived")
    newest = F.max(delivery).over(Window.partitionBy("source"))
    return partials.withColumn("_newest", newest).where(F.col("_newest") == delivery).drop("_newest")


def population_from_sheets(partials: DataFrame) -> DataFrame:
    """``population_wide`` over the sheets whose partials are given."""
    counted = partials.where("department_id IS NOT NULL")
    return census.population_wide_from_bands(census.merge_band_partials(counted))


def _people_by_sheet(cells: DataFrame) -> DataFrame:
    """People per sheet, department and band, the total included."""
    return census.people_by_band(census.census_tidy_positions(cells), "source")


def revision_effects(cells: DataFrame, revisions: DataFrame) -> DataFrame:
    """Departments and bands whose population the corrections change:
    people_before, people_after and their difference.

    Nothing is counted twice: the figures before come from one pass over the
    census, in which the sums of replaced sheets are also kept apart; what the
    newest editions add is counted from these alone. A department missing on
    one side has 0 there, and equal figures give no row.
    """
    replaced = newest_editions(revisions).select("source", F.lit(True).alias("replaced"))
    before = _people_by_sheet(cells).join(replaced, "source", "left")
    gone = F.when(F.col("replaced"), -F.col("people")).otherwise(0)
    before = before.select("department_id", "band", F.col("people").alias("before"), gone.alias("change"))
    added = _people_by_sheet(newest_rows(revisions)).select("department_id", "band", F.lit(0).cast("bigint").alias("before"), F.col("people").alias("change"))
    sums = before.unionByName(added).groupBy("department_id", "band").agg(
        F.sum("before").cast("bigint").alias("people_before"), F.sum("change").cast("bigint").alias("change")
    )
    return sums.where("change != 0").select(
        "department_id", "band", "people_before", (F.col("people_before") + F.col("change")).alias("people_after"), "change"
    )
