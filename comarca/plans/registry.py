"""School registry: mainstream school listings, their departments and levels.

Every plan here is a narrow projection of the registry (no shuffle) except
the validation and roll-up aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comarca import config as C
from comarca.functions.codes import any_flag, parent_code


def _mainstream(registry: DataFrame) -> DataFrame:
    return registry.filter(F.col("mainstream") == C.MAINSTREAM_TRUE)


def _department_id() -> F.Column:
    capital = F.coalesce(F.col("department").contains(C.CAPITAL_DISTRICT_WORD), F.lit(False))
    return F.when(capital, F.lit(C.CAPITAL_DEPARTMENT_ID).cast("bigint")).otherwise(parent_code(F.col("locality_id")))


def school_table(registry: DataFrame) -> DataFrame:
    """Mainstream listings with their department code (capital districts
    merged). Repeated listings stay as separate rows."""
    return _mainstream(registry).select("school_id", _department_id().alias("department_id"))


def all_listings(registry: DataFrame) -> DataFrame:
    """Department code of every listing, and whether it is a mainstream school."""
    mainstream = F.coalesce(F.col("mainstream") == C.MAINSTREAM_TRUE, F.lit(False))
    return registry.select(_department_id().alias("department_id"), mainstream.alias("mainstream"))


def school_table_flags(registry: DataFrame) -> DataFrame:
    """Mainstream listings with one 0/1 flag per level (kindergarten,
    primary, secondary); a level cell counts only when it is exactly '1'."""
    names = ("kindergarten", "primary", "secondary")
    flags = [
        any_flag(cols, 1).cast("int").alias(name) for name, (_, _, cols) in zip(names, C.SCHOOL_LEVELS)
    ]
    return _mainstream(registry).select("school_id", _department_id().alias("department_id"), *flags)


def level_ids() -> F.Column:
    """Array of the level ids a listing offers (zero to three entries)."""
    offered = F.array(*[F.when(any_flag(cols, 1) == 1, F.lit(level_id).cast("bigint")) for level_id, _, cols in C.SCHOOL_LEVELS])
    return F.filter(offered, lambda x: x.isNotNull())


def school_levels(registry: DataFrame) -> DataFrame:
    """Per mainstream listing and offered level: school_id, department_id and
    level_id. The generator replaces a join to the level lookup: an OR over
    three flag columns would otherwise plan as a nested-loop join."""
    return _mainstream(registry).select(
        "school_id", _department_id().alias("department_id"), F.explode(level_ids()).alias("level_id")
    )


def school_listing_levels(registry: DataFrame) -> DataFrame:
    """Per mainstream listing: department_id and whether it offers at least
    one level of the model."""
    return _mainstream(registry).select(
        _department_id().alias("department_id"), (F.size(level_ids()) > 0).alias("has_level")
    )


def school_level_bridge(registry: DataFrame) -> DataFrame:
    """(school_id, level_id) per mainstream listing and level it offers."""
    return school_levels(registry).select("school_id", "level_id")


def level_lookup(spark: SparkSession) -> DataFrame:
    """The level table of the model: 1 jardin, 2 primaria, 3 secundaria."""
    return spark.createDataFrame(
        [(level_id, name) for level_id, name, _ in C.SCHOOL_LEVELS], "level_id bigint, level string"
    )


def school_id_repeats(registry: DataFrame) -> DataFrame:
    """School ids listed more than once, with how many of those listings are
    mainstream."""
    per_id = registry.groupBy("school_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(F.col("mainstream") == C.MAINSTREAM_TRUE, F.lit(1))).alias("mainstream_listings"),
    )
    return per_id.filter(F.col("listings") > 1)


def schools_by_province_level(registry: DataFrame) -> DataFrame:
    """Mainstream listing-level pairs per province (capital 2000 gives 2)."""
    return school_levels(registry).groupBy(
        parent_code(F.col("department_id")).alias("province_id"), "level_id"
    ).agg(F.count(F.lit(1)).alias("schools"))


def sector_counts(registry: DataFrame) -> DataFrame:
    """Mainstream listings per department, sector and area type (NULL is its
    own group), with each group's share of the department's listings.

    The share's window runs over the aggregated rows, a handful per
    department, so a hot department is never gathered as raw listings.
    """
    counts = _mainstream(registry).groupBy(_department_id().alias("department_id"), "sector", "area_type").agg(
        F.count(F.lit(1)).alias("schools")
    )
    per_department = Window.partitionBy("department_id")
    return counts.withColumn("share", F.col("schools") / F.sum("schools").over(per_department))
