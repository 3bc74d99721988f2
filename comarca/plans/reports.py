"""Per-department reports, the chart datasets and coverage follow-ups.

Every report starts from the department dimension (census departments whose
province appears in the directory), so departments without schools or
centres still get a row, and listings in unknown departments reach none.
Facts are aggregated per department before they are joined (one row per
department on each side), so a hot department never multiplies rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comarca import config as C
from comarca.functions.codes import rate_per_thousand
from comarca.functions.text import mail_domain, mail_domain_first_label
from comarca.operators.nearest import nearest_km
from comarca.operators.stats import box_outliers, box_summary, group_mode, linear_trend, with_fitted_line


@dataclass(frozen=True)
class ReportInputs:
    """What the reports read.

    population: population_wide rows. provinces: province_dim rows.
    school_levels: (department_id, level_id) per mainstream listing and level.
    schools: (department_id) per mainstream listing.
    centres: (department_id, capacity) per directory listing, unknown as 0.
    links: (department_id, mail) per address token occurrence.
    """

    population: DataFrame
    provinces: DataFrame
    schools: DataFrame
    school_levels: DataFrame
    centres: DataFrame
    links: DataFrame


def departments(inp: ReportInputs) -> DataFrame:
    """Department rows of the reports: each population row paired with each
    province row of its code (a code with two short names pairs twice)."""
    return inp.population.join(inp.provinces, "province_id", "inner")


def department_dim(population: DataFrame, provinces: DataFrame) -> DataFrame:
    """Department table of the model."""
    return population.join(provinces, "province_id", "inner").select("department_id", "province_id", "department")


def department_dim_wide(population: DataFrame, provinces: DataFrame) -> DataFrame:
    """Wide department table: province name, department and band populations."""
    return population.join(provinces, "province_id", "inner").select(
        "province", "department", "department_id", "pop_kindergarten", "pop_primary", "pop_secondary"
    )


def sort_columns(order: tuple[str, ...]) -> list[Column]:
    """Sort columns of an order spec: a name sorts ascending, a name with a
    leading '-' descending; NULL goes last either way."""
    return [F.col(n[1:]).desc_nulls_last() if n.startswith("-") else F.col(n).asc_nulls_last() for n in order]


def _count_by_department(df: DataFrame, name: str, cond: Column | None = None) -> DataFrame:
    rows = df if cond is None else df.filter(cond)
    return rows.groupBy("department_id").agg(F.count(F.lit(1)).alias(name))


def _zero(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)


def _level_counts(school_levels: DataFrame) -> DataFrame:
    """Schools offering each level per department: one conditional aggregate,
    a single shuffle, turns level rows into three counts."""
    names = ("kindergartens", "primaries", "secondaries")
    return school_levels.groupBy("department_id").agg(
        *[F.count(F.when(F.col("level_id") == level_id, 1)).alias(name) for name, (level_id, _, _) in zip(names, C.SCHOOL_LEVELS)]
    )


def schools_by_level(inp: ReportInputs) -> DataFrame:
    """Schools offering each level beside that band's population, in no order."""
    return departments(inp).join(_level_counts(inp.school_levels), "department_id", "left").select(
        "province",
        "department",
        "department_id",
        _zero("kindergartens"),
        "pop_kindergarten",
        _zero("primaries"),
        "pop_primary",
        _zero("secondaries"),
        "pop_secondary",
    )


def report_schools_by_level(inp: ReportInputs) -> DataFrame:
    """Report 1: ``schools_by_level`` in the report's order."""
    return schools_by_level(inp).orderBy(*sort_columns(SCHOOLS_BY_LEVEL_ORDER))


SCHOOLS_BY_LEVEL_ORDER = ("province", "-primaries", "department", "department_id")
LARGE_CENTRES_ORDER = ("province", "-large_centres", "department", "department_id")
MAIL_DOMAIN_ORDER = ("province", "department", "department_id")
CENTRES_BY_PROVINCE_ORDER = ("-centres", "province")


def report_large_centres(inp: ReportInputs, threshold: int = C.LARGE_CENTRE_SEATS) -> DataFrame:
    """Report 2: centres with capacity strictly above ``threshold``."""
    large = _count_by_department(inp.centres, "large_centres", F.col("capacity") > threshold)
    out = departments(inp).join(large, "department_id", "left").select(
        "province", "department", "department_id", _zero("large_centres")
    )
    return out.orderBy(*sort_columns(LARGE_CENTRES_ORDER))


def department_totals(inp: ReportInputs, zero_fill: bool = True) -> DataFrame:
    """The rows of report 3 in no order, for aggregates and joins."""
    schools = _count_by_department(inp.schools, "schools")
    centres = _count_by_department(inp.centres, "centres")
    joined = departments(inp).join(schools, "department_id", "left").join(centres, "department_id", "left")
    counts = [_zero("schools"), _zero("centres")] if zero_fill else ["schools", "centres"]
    return joined.select("province", "department", "department_id", *counts, "pop_total")


TOTALS_ORDER = ("-schools", "-centres", "province", "department", "department_id")


def report_department_totals(inp: ReportInputs, zero_fill: bool = True) -> DataFrame:
    """Report 3: mainstream schools, centres and total population.

    ``zero_fill=False`` leaves missing counts NULL, sorted after numbers.
    """
    return department_totals(inp, zero_fill).orderBy(*sort_columns(TOTALS_ORDER))


def report_department_totals_v1(inp: ReportInputs) -> DataFrame:
    """Report 3 joined as the first version did: total population matched on
    the three band populations, so a shared triple multiplies rows."""
    bands = ["pop_kindergarten", "pop_primary", "pop_secondary"]
    wide = departments(inp).select("province", "department", "department_id", *bands)
    totals = inp.population.select(*bands, "pop_total")
    schools = _count_by_department(inp.schools, "schools")
    centres = _count_by_department(inp.centres, "centres")
    joined = (
        wide.join(totals, bands, "inner")
        .join(schools, "department_id", "left")
        .join(centres, "department_id", "left")
    )
    out = joined.select("province", "department", "department_id", _zero("schools"), _zero("centres"), "pop_total")
    return out.orderBy(*sort_columns(TOTALS_ORDER))


def _mail_domains(links: DataFrame, pick: str, first_label_rule: bool = False) -> DataFrame:
    """One mail domain for each department that has an address link."""
    rule = mail_domain_first_label if first_label_rule else mail_domain
    labelled = links.select("department_id", rule(F.col("mail")).alias("domain"))
    if pick == "max":
        # Distinct (department, label) pairs first, a hash aggregate, so the
        # sort-based text max sees one row per pair rather than every link.
        pairs = labelled.distinct()
        return pairs.groupBy("department_id").agg(F.max("domain").alias("domain"))
    if pick == "mode":
        return group_mode(labelled, ["department_id"], "domain", "domain")
    raise ValueError(f"pick must be 'max' or 'mode', not {pick!r}")


def report_mail_domain(inp: ReportInputs, pick: str = "max", first_label_rule: bool = False) -> DataFrame:
    """Report 4: one mail domain per department, NULL when it has no link.

    ``pick='max'`` takes the greatest label; ``pick='mode'`` the label on the
    most links (ties to the smallest). ``first_label_rule`` uses the first
    version's domain rule.
    """
    chosen = _mail_domains(inp.links, pick, first_label_rule)
    out = departments(inp).join(chosen, "department_id", "left").select(
        "province", "department", "department_id", "domain"
    )
    return out.orderBy(*sort_columns(MAIL_DOMAIN_ORDER))


def department_figures(inp: ReportInputs, threshold: int = C.LARGE_CENTRE_SEATS) -> DataFrame:
    """The figures of all four reports side by side, one row per row of the
    department table, in no order.

    Listings are counted per department first (large centres with the
    others), so every join meets one row per department on either side.
    """
    centres = inp.centres.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("centres"), F.count(F.when(F.col("capacity") > threshold, 1)).alias("large_centres")
    )
    facts = departments(inp)
    for counts in (_level_counts(inp.school_levels), _count_by_department(inp.schools, "schools"), centres, _mail_domains(inp.links, "max")):
        facts = facts.join(counts, "department_id", "left")
    return facts.select(
        "province",
        "department",
        "department_id",
        _zero("kindergartens"),
        "pop_kindergarten",
        _zero("primaries"),
        "pop_primary",
        _zero("secondaries"),
        "pop_secondary",
        *(_zero(c) for c in ("large_centres", "schools", "centres")),
        "pop_total",
        "domain",
    )


def centres_by_province(totals: DataFrame) -> DataFrame:
    """Chart data: centres summed per province of report 3."""
    return (
        totals.groupBy("province")
        .agg(F.sum("centres").cast("bigint").alias("centres"))
        .orderBy(*sort_columns(CENTRES_BY_PROVINCE_ORDER))
    )


def province_totals(totals: DataFrame) -> DataFrame:
    """Report 3 rolled up per province."""
    return totals.groupBy("province").agg(
        F.count(F.lit(1)).alias("departments"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("schools", "centres", "pop_total")],
    )


def level_rows(report1: DataFrame) -> DataFrame:
    """Report 1 stacked into one row per department and level (people,
    schools): one Expand, no shuffle."""
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(level).alias("level"), F.col(pop).alias("people"), F.col(cnt).alias("schools"))
                for level, pop, cnt in C.TREND_LEVELS
            ]
        )
    )
    return report1.select("province", "department", "department_id", stacked.alias("_l")).select(
        "province",
        "department",
        "department_id",
        F.col("_l.level").alias("level"),
        F.col("_l.people").cast("bigint").alias("people"),
        F.col("_l.schools").cast("bigint").alias("schools"),
    )


def school_population_trend(report1: DataFrame) -> DataFrame:
    """Chart data: schools against band population with one least-squares
    line per level over every department."""
    rows = level_rows(report1)
    return with_fitted_line(rows, ["level"], "people", "schools").select(
        "province", "department", "department_id", "level", "people", "schools", "slope", "intercept", "fitted"
    )


def school_trend_by_province(report1: DataFrame) -> DataFrame:
    """Least-squares line of schools on people per province and level."""
    return linear_trend(level_rows(report1), ["province", "level"], "people", "schools")


def level_rates(report1: DataFrame) -> DataFrame:
    """Schools per thousand children of each level's band."""
    return level_rows(report1).withColumn("schools_per_1000", rate_per_thousand(F.col("schools"), F.col("people")))


def level_coverage_gaps(report1: DataFrame) -> DataFrame:
    """Departments and levels with children of the level's age band but no
    mainstream school offering that level: the uncovered age groups."""
    return level_rows(report1).filter((F.col("schools") == 0) & (F.col("people") > 0)).select(
        "province", "department", "department_id", "level", "people"
    )


def school_distribution(totals: DataFrame, approx: bool = False) -> DataFrame:
    """Chart data: spread of schools per department within each province."""
    return box_summary(totals, ["province"], "schools", approx)


def school_distribution_outliers(totals: DataFrame) -> DataFrame:
    """Departments beyond their province's whiskers."""
    summary = box_summary(totals, ["province"], "schools")
    return box_outliers(totals.select("province", "department", "department_id", "schools"), summary, ["province"], "schools")


def per_capita_rates(totals: DataFrame, with_centres_only: bool = True) -> DataFrame:
    """Chart data: schools and centres per thousand inhabitants.

    ``with_centres_only`` keeps departments with at least one centre.
    """
    rows = totals.filter(F.col("centres") > 0) if with_centres_only else totals
    return rows.select(
        "department",
        "department_id",
        rate_per_thousand(F.col("schools"), F.col("pop_total")).alias("schools_per_1000"),
        rate_per_thousand(F.col("centres"), F.col("pop_total")).alias("centres_per_1000"),
    )


def department_coverage_gaps(totals: DataFrame) -> DataFrame:
    """Departments with no mainstream school or no cultural centre."""
    return totals.filter((F.col("schools") == 0) | (F.col("centres") == 0)).select(
        "province",
        "department",
        "department_id",
        "schools",
        "centres",
        "pop_total",
        (F.col("schools") == 0).alias("no_school"),
        (F.col("centres") == 0).alias("no_centre"),
    )


def orphan_listings(dims: DataFrame, schools: DataFrame, centres: DataFrame) -> DataFrame:
    """Listings per kind and department code absent from the department
    table. Listings are counted per code first; only those small counts
    meet the department codes in an anti join."""
    known = dims.select("department_id").distinct()
    parts = []
    for kind, rows in (("school", schools), ("centre", centres)):
        counted = rows.groupBy("department_id").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.join(known, "department_id", "left_anti").select(F.lit(kind).alias("listing"), "department_id", "rows"))
    return parts[0].unionByName(parts[1])


def population_without_province(population: DataFrame, provinces: DataFrame) -> DataFrame:
    """Census departments whose province has no directory listing."""
    return population.join(provinces.select("province_id").distinct(), "province_id", "left_anti").select(
        "province_id", "department_id", "department", "pop_total"
    )



def registry_sector_mix(inp: ReportInputs, sectors: DataFrame) -> DataFrame:
    """Mainstream listings per report department by sector and area type,
    with their share of the department's listings; the groups of a
    department add up to its schools in report 3.

    ``sectors`` is already one row per department and group, so the join
    to the departments never meets raw listings.
    """
    return departments(inp).join(sectors, "department_id", "inner").select(
        "province", "department", "department_id", "sector", "area_type", "schools", "share"
    )


def centre_management_mix(inp: ReportInputs, management: DataFrame) -> DataFrame:
    """Cultural centres per report department by management type (public,
    private, community as the directory names them), with seats and their
    share of the department's listings; the groups of a department add up
    to its centres in report 3."""
    return departments(inp).join(management, "department_id", "inner").select(
        "province", "department", "department_id", "management", "centres", "seats", "share"
    )


def centre_capacity_bands(inp: ReportInputs, bands: DataFrame) -> DataFrame:
    """Centres by seat band for every report department, 0 where it has none."""
    return departments(inp).join(bands, "department_id", "left").select(
        "province", "department", "department_id", _zero("unknown"), _zero("up_to_threshold"), _zero("above_threshold")
    )


def large_centre_access(inp: ReportInputs, places: DataFrame, threshold: int = C.LARGE_CENTRE_SEATS) -> DataFrame:
    """Per report department, its centres with a known position and how far the
    nearest large centre is from them, on average and at most.

    Places are counted per department and position first, and each position is
    searched for once.
    """
    per_position = places.groupBy("department_id", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    distances = nearest_km(places, places.where(F.col("capacity") > threshold))
    access = per_position.join(distances, ["latitude", "longitude"], "left").groupBy("department_id").agg(
        F.sum("n").alias("places"), (F.sum(F.col("n") * F.col("km")) / F.sum("n")).alias("mean_km"), F.max("km").alias("max_km")
    )
    return departments(inp).join(access, "department_id", "left").select(
        "province", "department", "department_id", _zero("places"), "mean_km", "max_km"
    )


def centre_school_relation(totals: DataFrame) -> DataFrame:
    """Whether departments with more schools per inhabitant have more centres
    too: linear and rank correlation of the two rates, per province and, under
    a NULL province, for the country.

    Equal rates share the mean of their ranks. A group in which either rate has
    one value only has no correlation. There is a row for each department, so
    the country's ranks are a small window.
    """
    schools, centres = (rate_per_thousand(F.col(c), F.col("pop_total")) for c in ("schools", "centres"))
    rates = totals.where((F.col("centres") > 0) & (F.col("pop_total") > 0)).select("province", schools.alias("a"), centres.alias("b"))
    grouped = rates.select(F.explode(F.array(F.col("province"), F.lit(None))).alias("province"), "a", "b")
    ranks = {}
    for c in ("a", "b"):
        ties = F.count(F.lit(1)).over(Window.partitionBy("province", c))
        ranks[f"rank_{c}"] = F.rank().over(Window.partitionBy("province").orderBy(c)) + (ties - 1) / 2
    varied = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    return grouped.withColumns(ranks).groupBy("province").agg(
        F.count(F.lit(1)).alias("departments"),
        F.when(varied, F.round(F.corr("a", "b"), 6)).alias("correlation"),
        F.when(varied, F.round(F.corr("rank_a", "rank_b"), 6)).alias("rank_correlation"),
    )
