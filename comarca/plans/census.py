"""Census normalisation: sectioned sheets to tidy rows and department bands.

A census sheet is a printed report: a title, then per area a marker row
(``AREA # 06427`` beside the area name), a heading, one row per age and a
total, then a national summary block. The plans below label rows with their
area, drop the report furniture and aggregate people into school-age bands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca import config as C
from comarca.functions.codes import bucketize, parent_code, remap_values
from comarca.functions.text import extract_digits, is_integer_text, strict_long, trim_white_space
from comarca.operators.ordered import carry_forward, take_prefix


def _is_marker(c1):
    return F.coalesce(F.col(c1).contains(C.AREA_MARKER), F.lit(False))


def census_section_labels(cells: DataFrame, bucket_rows: int = C.ORDER_BUCKET_ROWS) -> DataFrame:
    """Every sheet row with the code and name of the latest area marker at or
    above it in the same source (a marker labels itself).

    ``area_code`` keeps leading zeros; a marker with a NULL name gives NULL,
    never the previous area's name; rows above the first marker get NULL.
    """
    marker = F.when(_is_marker("c1"), F.struct(extract_digits(F.col("c1")).alias("code"), F.col("c2").alias("name")))
    labelled = carry_forward(cells.select("source", "pos", "c1", "c2"), ["source"], "pos", {"_area": marker}, bucket_rows)
    return labelled.select(
        "source", "pos", F.col("_area.code").alias("area_code"), F.col("_area.name").alias("area_name")
    )


def census_tidy_positions(cells: DataFrame, bucket_rows: int = C.ORDER_BUCKET_ROWS) -> DataFrame:
    """Tidy census rows that still carry their ``source`` and ``pos``.

    Steps: drop rows whose two useful cells are both NULL; label rows with
    their area (code from the marker's digits, name as given); cut each
    source at its first summary row; drop unlabelled rows, headings, totals
    and markers; read age and people as integers, failing on other text.
    """
    useful = cells.select("source", "pos", "c1", "c2").filter(F.col("c1").isNotNull() | F.col("c2").isNotNull())
    marker = F.when(
        _is_marker("c1"),
        F.struct(extract_digits(F.col("c1")).alias("code"), F.col("c2").alias("name")),
    )
    summary = F.when(F.col("c1") == C.SUMMARY_WORD, F.lit(True))
    labelled = carry_forward(useful, ["source"], "pos", {"_area": marker, "_cut": summary}, bucket_rows)
    kept = labelled.filter(
        F.col("_area").isNotNull()
        & F.col("_cut").isNull()
        & ~F.coalesce(F.col("c1").isin(*C.HEADING_WORDS) | _is_marker("c1"), F.lit(False))
    )
    # A filter is kept by plans that read no head count, so they fail as well.
    people = strict_long(F.col("c2"), "census head count")
    kept = kept.filter(people.isNotNull() | F.col("c2").isNull())
    return kept.select(
        "source",
        "pos",
        strict_long(F.col("_area.code"), "area code").alias("department_id"),
        F.col("_area.name").alias("department"),
        strict_long(F.col("c1"), "census age").alias("age"),
        people.alias("people"),
    )


def census_tidy(cells: DataFrame, bucket_rows: int = C.ORDER_BUCKET_ROWS) -> DataFrame:
    """One row per area block and age: department_id, department, age, people.

    Areas repeated across blocks or sheets give separate rows; nothing is
    summed here.
    """
    return census_tidy_positions(cells, bucket_rows).drop("source", "pos")


def census_tidy_limit(
    cells: DataFrame, n: int = C.CENSUS_ROW_CUT, bucket_rows: int = C.ORDER_BUCKET_ROWS
) -> DataFrame:
    """The first ``n`` tidy rows in file order (source, then pos)."""
    tidy = census_tidy_positions(cells, bucket_rows)
    return take_prefix(tidy, ["source"], "pos", n, bucket_rows).drop("source", "pos")


def _band():
    return F.when(F.col("age") >= 0, bucketize(F.col("age"), C.AGE_BANDS)).alias("band")


def _recoded_department():
    capital = F.coalesce(F.col("department").contains(C.CAPITAL_DISTRICT_WORD), F.lit(False))
    return (
        F.when(capital, F.lit(C.CAPITAL_DEPARTMENT_ID).cast("bigint"))
        .otherwise(remap_values(F.col("department_id"), C.CENSUS_CODE_FIXES))
        .alias("department_id"),
        F.when(capital, F.lit(C.CAPITAL_DEPARTMENT_NAME)).otherwise(F.col("department")).alias("department"),
    )


def recoded(tidy: DataFrame, *keep: str) -> DataFrame:
    """Capital districts merged into one department; two codes corrected;
    ``keep`` columns pass through."""
    return tidy.select(*keep, *_recoded_department(), "age", "people", _band())


def band_partials(tidy: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys`` and department: rows and people per band, all-age
    total, and the smallest trimmed name. Every aggregate merges by
    ``merge_band_partials``, so parts of the census (such as single sheets)
    can be aggregated apart and combined later.

    The rows are first summed per code and name as printed: a hash aggregate
    (text keys are fine there, unlike a text ``min``) whose partial
    aggregation absorbs a hot department before the exchange. Only its
    output, a few rows per department, has its codes corrected and names
    trimmed and meets the sort-based ``min`` of the name.
    """
    banded = tidy.select(*keys, "department_id", "department", "people", _band())
    aggs = []
    for _, band in C.AGE_BANDS:
        in_band = F.col("band") == band
        aggs.append(F.count(F.when(in_band, F.lit(1))).alias(f"_rows_{band}"))
        aggs.append(F.sum(F.when(in_band, F.col("people"))).alias(f"_people_{band}"))
    aggs.append(F.sum("people").alias("pop_total"))
    printed = banded.groupBy(*keys, "department_id", "department").agg(*aggs)
    sums = [c for c in printed.columns if c not in (*keys, "department_id", "department")]
    per_name = printed.select(*keys, *_recoded_department(), *sums)
    return merge_band_partials(per_name.withColumn("department", trim_white_space(F.col("department"))), *keys)


def merge_band_partials(partials: DataFrame, *keys: str) -> DataFrame:
    """Combine band partials of the same ``keys`` and department: counts
    and sums add up, the smallest name wins."""
    aggs = []
    for _, band in C.AGE_BANDS:
        aggs.append(F.sum(f"_rows_{band}").alias(f"_rows_{band}"))
        aggs.append(F.sum(f"_people_{band}").alias(f"_people_{band}"))
    aggs.append(F.sum("pop_total").alias("pop_total"))
    aggs.append(F.min("department").alias("department"))
    return partials.groupBy(*keys, "department_id").agg(*aggs)


def people_by_band(tidy: DataFrame, *keys: str) -> DataFrame:
    """People per ``keys``, department and band label, one row for each band
    and one for the total, 0 where a band has no rows. Every number adds up
    over parts of the census."""
    sums = [F.sum(F.when(F.col("band") == band, F.col("people")).otherwise(0)).alias(label) for band, label in C.BAND_LABELS]
    wide = recoded(tidy, *keys).groupBy(*keys, "department_id").agg(*sums, F.coalesce(F.sum("people"), F.lit(0)).alias(C.TOTAL_LABEL))
    labels = [label for _, label in C.BAND_LABELS] + [C.TOTAL_LABEL]
    return wide.unpivot([*keys, "department_id"], labels, "band", "people")


def _band_aggregate(tidy: DataFrame) -> DataFrame:
    return band_partials(tidy)


def _wide_columns(agg: DataFrame, zero_missing: bool) -> DataFrame:
    pops = []
    for _, band in C.AGE_BANDS:
        people = F.col(f"_people_{band}")
        pops.append((F.coalesce(people, F.lit(0)) if zero_missing else people).cast("bigint").alias(f"pop_{band}"))
    return agg.select(
        parent_code(F.col("department_id")).alias("province_id"),
        "department_id",
        "department",
        *pops,
        F.col("pop_total").cast("bigint").alias("pop_total"),
    )


def population_wide(tidy: DataFrame) -> DataFrame:
    """Departments with rows in all three school-age bands: band and total
    populations. Departments lacking a band are dropped."""
    return population_wide_from_bands(_band_aggregate(tidy))


def population_wide_from_bands(bands: DataFrame) -> DataFrame:
    """``population_wide`` from per-department band aggregates."""
    complete = bands.filter(F.col("_rows_kindergarten") > 0) \
        .filter(F.col("_rows_primary") > 0) \
        .filter(F.col("_rows_secondary") > 0)
    return _wide_columns(complete, zero_missing=False)


def population_wide_all(tidy: DataFrame) -> DataFrame:
    """Every census department; a band without rows is 0."""
    return _wide_columns(_band_aggregate(tidy), zero_missing=True)


def population_long(wide: DataFrame) -> DataFrame:
    """Four rows per department: the three band labels and 'total'.

    One ``Expand`` with no shuffle. Rows are already distinct because
    department_id is unique in the wide table.
    """
    pairs = [(f"pop_{band}", label) for band, label in C.BAND_LABELS] + [("pop_total", C.TOTAL_LABEL)]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(label).alias("band"), F.col(col).alias("people")) for col, label in pairs])
    )
    return wide.select("department_id", stacked.alias("_b")).select(
        "department_id", F.col("_b.band").alias("band"), F.col("_b.people").cast("bigint").alias("people")
    )


def population_wide_from_long(long: DataFrame) -> DataFrame:
    """Inverse of ``population_long`` (province_id and department omitted)."""
    aggs = [
        F.max(F.when(F.col("band") == label, F.col("people"))).alias(f"pop_{band}") for band, label in C.BAND_LABELS
    ]
    aggs.append(F.max(F.when(F.col("band") == C.TOTAL_LABEL, F.col("people"))).alias("pop_total"))
    return long.groupBy("department_id").agg(*aggs)


def census_block_totals(cells: DataFrame, bucket_rows: int = C.ORDER_BUCKET_ROWS) -> DataFrame:
    """Per area block (its source and marker position): code and name, the
    number of age rows, the sum of their head counts, the printed total,
    the number of total rows and whether the block adds up (exactly one
    total row, equal to the sum).

    Blocks are told apart by their marker's position, so an area printed
    twice gives two blocks. Rows are labelled as for ``census_tidy`` (the
    summary block and rows above the first marker are left out); heading
    rows are skipped, and cells that are no integer text are counted as
    unreadable. One hash aggregate per block follows the labelling.
    """
    useful = cells.select("source", "pos", "c1", "c2").filter(F.col("c1").isNotNull() | F.col("c2").isNotNull())
    marker = F.when(
        _is_marker("c1"),
        F.struct(
            F.col("pos").alias("pos"),
            extract_digits(F.col("c1")).alias("code"),
            F.col("c2").alias("name"),
        ),
    )
    summary = F.when(F.col("c1") == C.SUMMARY_WORD, F.lit(True))
    labelled = carry_forward(useful, ["source"], "pos", {"_block": marker, "_cut": summary}, bucket_rows)
    rows = labelled.filter(
        F.col("_block").isNotNull()
        & F.col("_cut").isNull()
        & ~F.coalesce(_is_marker("c1") | (F.col("c1") == C.HEADING_ROW_WORD), F.lit(False))
    )
    is_total = F.coalesce(F.col("c1") == C.TOTAL_ROW_WORD, F.lit(False))
    people = F.when(is_integer_text(F.col("c2")), F.col("c2").cast("bigint"))
    blocks = rows.groupBy(
        "source",
        F.col("_block.pos").alias("block_pos"),
        strict_long(F.col("_block.code"), "area code").alias("department_id"),
        F.col("_block.name").alias("department"),
    ).agg(
        F.count(F.when(~is_total, F.lit(1))).alias("age_rows"),
        F.sum(F.when(~is_total, people)).alias("counted"),
        F.sum(F.when(is_total, people)).alias("printed"),
        F.count(F.when(is_total, F.lit(1))).alias("total_rows"),
        F.count(F.when(F.col("c2").isNotNull() & people.isNull(), F.lit(1))).alias("unreadable"),
    )
    agrees = (F.col("total_rows") == 1) & (F.col("unreadable") == 0) & F.coalesce(F.col("counted") == F.col("printed"), F.lit(False))
    return blocks.withColumn("adds_up", agrees)


def census_name_variants(cells: DataFrame) -> DataFrame:
    """Area codes whose markers disagree on the name or lack one."""
    markers = cells.filter(_is_marker("c1")).select(
        strict_long(extract_digits(F.col("c1")), "area code").alias("department_id"), "c2"
    )
    per_code = markers.groupBy("department_id").agg(
        F.countDistinct("c2").alias("names"),
        F.count(F.when(F.col("c2").isNull(), F.lit(1))).alias("null_markers"),
        F.count(F.lit(1)).alias("markers"),
    )
    return per_code.filter((F.col("names") > 1) | (F.col("null_markers") > 0))


def age_profile(tidy: DataFrame) -> DataFrame:
    """National head count by single year of age, with the number of
    distinct areas reporting that age."""
    return tidy.groupBy("age").agg(
        F.sum("people").cast("bigint").alias("people"), F.countDistinct("department_id").alias("areas")
    )


def population_by_province(wide: DataFrame) -> DataFrame:
    """Band and total population rolled up per province."""
    return wide.groupBy("province_id").agg(
        F.count(F.lit(1)).alias("departments"),
        *[F.sum(f"pop_{band}").cast("bigint").alias(f"pop_{band}") for _, band in C.AGE_BANDS],
        F.sum("pop_total").cast("bigint").alias("pop_total"),
    )
