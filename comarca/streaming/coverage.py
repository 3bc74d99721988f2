"""Structured Streaming jobs that keep coverage figures current as files
arrive.

- Department populations: census sheets arrive as workbooks, each sheet
  whole in one file, so a micro-batch always holds whole sheets. Each
  batch reduces its sheets to band partials per department; the current
  populations merge the partials of all batches (one small aggregate over
  batches x departments) and apply the same rules as the batch plan.
- Centre and school counts: stateful streaming aggregates per department.
  State holds one row per department, so it is bounded by the geography,
  not by the data; every trigger writes the complete counts.

Batch outputs go through ``streaming.sink``: a replayed batch adds a new
attempt and readers take one committed attempt per batch, so nothing is
counted twice and nothing is deleted. Every stream keeps its offsets and
state in a checkpoint folder; a restart with the same folder resumes after
the last committed batch, and the file source never reads a logged file
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comarca import config as C
from comarca.plans import census, directory, registry, revisions
from comarca.schemas import CULTURE_CENTRES, without
from comarca.sources.ingest import CSV_OPTIONS, read_census_workbooks, read_school_workbooks
from comarca.streaming.sink import committed_rows, compact, latest_rows, write_batch

PARTIALS = "band_partials"
SHEETS = "sheet_partials"
CURRENT = "counts"
# Parts of the state of running counts. It has a row per department, and every part
# is read and written again in each micro-batch.
STATE_PARTS = 8


def _start(stream: DataFrame, name: str, checkpoint_dir: str, sink, output_mode: str) -> StreamingQuery:
    """Run ``stream`` into ``sink`` over everything available now, then stop."""
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint_dir).outputMode(output_mode)
    return writer.foreachBatch(sink).trigger(availableNow=True).start()


def _start_counts(spark: SparkSession, counts: DataFrame, name: str, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Keep the complete ``counts`` under ``out_dir``. A stream takes the session's
    number of shuffle partitions for its state when it starts."""
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(min(int(parts), STATE_PARTS)))
    try:
        return _start(counts, name, checkpoint_dir, _complete_to(f"{out_dir.rstrip('/')}/{CURRENT}"), "complete")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)


# Department populations ------------------------------------------------------


def start_population_stream(
    spark: SparkSession, sheets_dir: str, state_dir: str, checkpoint_dir: str, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Process every census workbook not yet seen in ``sheets_dir`` and
    stop; band partials go to ``<state_dir>/band_partials``."""
    cells = read_census_workbooks(spark, sheets_dir, stream=True, files_per_trigger=files_per_trigger)
    target = f"{state_dir.rstrip('/')}/{PARTIALS}"

    def write_partials(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # the plan reads the sheets several times
        write_batch(census.band_partials(census.census_tidy_positions(batch)), target, batch_id)
        batch.unpersist()

    return _start(cells, "population_wide", checkpoint_dir, write_partials, "append")


def population_wide_current(spark: SparkSession, state_dir: str) -> DataFrame:
    """Department populations over every sheet processed so far, by the
    rules of ``population_wide``."""
    partials = committed_rows(spark, f"{state_dir.rstrip('/')}/{PARTIALS}").drop("batch_id")
    return census.population_wide_from_bands(census.merge_band_partials(partials))


def compact_population_state(spark: SparkSession, state_dir: str) -> int | None:
    """Merge the band partials of every processed batch into one table, so
    reading the current populations opens one folder plus the batches after
    it; returns the newest batch covered. Safe while the stream runs."""
    return compact(spark, f"{state_dir.rstrip('/')}/{PARTIALS}", census.merge_band_partials)


# Department populations with corrections ---------------------------------------


def start_revisions_stream(
    spark: SparkSession, sheets_dir: str, state_dir: str, checkpoint_dir: str, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Process every census workbook not yet seen in ``sheets_dir``, first
    deliveries and corrections alike, and stop.

    A correction has its edition in the file name: ``north-v3.xlsx`` is the
    third edition of ``north.xlsx``. The state, under
    ``<state_dir>/sheet_partials``, has partial sums per delivery, so a sheet
    can be replaced whole, and an old edition that comes late does no harm.
    """
    cells = read_census_workbooks(spark, sheets_dir, stream=True, files_per_trigger=files_per_trigger)
    edition = F.regexp_extract("source", C.EDITION_IN_NAME, 1).try_cast("bigint")
    cells = cells.withColumn("edition", F.coalesce(edition, F.lit(revisions.FIRST_EDITION)))
    cells = cells.withColumn("source", F.regexp_replace("source", C.EDITION_IN_NAME, ""))
    target = f"{state_dir.rstrip('/')}/{SHEETS}"

    def write_partials(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # the plan reads the sheets several times
        write_batch(revisions.sheet_partials(batch).withColumn("arrived", F.lit(batch_id).cast("bigint")), target, batch_id)
        batch.unpersist()

    return _start(cells, "census_revisions", checkpoint_dir, write_partials, "append")


def population_wide_revised(spark: SparkSession, state_dir: str) -> DataFrame:
    """Department populations over the newest edition of every sheet
    processed so far, by the rules of ``population_wide``."""
    partials = committed_rows(spark, f"{state_dir.rstrip('/')}/{SHEETS}").drop("batch_id")
    return revisions.population_from_sheets(revisions.newest_partials(partials))


def compact_revisions_state(spark: SparkSession, state_dir: str) -> int | None:
    """Write the newest edition's partials of every sheet processed so far as
    one table and leave out all they replace; returns the newest batch
    covered. Safe while the stream runs."""
    return compact(spark, f"{state_dir.rstrip('/')}/{SHEETS}", revisions.newest_partials)


# Centre and school counts ----------------------------------------------------


def _complete_to(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, target, batch_id)

    return write


def start_centre_counts_stream(spark: SparkSession, csv_dir: str, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Running listings and large centres per department over the directory
    CSV files of ``csv_dir``; the complete counts go to ``<out_dir>/current``."""
    rows = spark.readStream.options(**CSV_OPTIONS).schema(without(CULTURE_CENTRES, "source", "pos")).csv(csv_dir)
    facts = directory.centre_facts(rows)
    counts = facts.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("centres"),
        F.count(F.when(F.col("capacity") > C.LARGE_CENTRE_SEATS, F.lit(1))).alias("large_centres"),
    )
    return _start_counts(spark, counts, "centre_counts", out_dir, checkpoint_dir)


def start_school_counts_stream(
    spark: SparkSession, workbooks_dir: str, out_dir: str, checkpoint_dir: str, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Running mainstream listings, and those offering a level, per
    department over the registry workbooks of ``workbooks_dir``; the
    complete counts go to ``<out_dir>/current``."""
    listings = registry.school_listing_levels(
        read_school_workbooks(spark, workbooks_dir, stream=True, files_per_trigger=files_per_trigger)
    )
    counts = listings.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("schools"),
        F.count(F.when(F.col("has_level"), F.lit(1))).alias("with_level"),
    )
    return _start_counts(spark, counts, "school_counts", out_dir, checkpoint_dir)


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts written by the latest trigger of a counts stream."""
    return latest_rows(spark, f"{out_dir.rstrip('/')}/{CURRENT}")
