"""Grouped statistics: least-squares lines, box-plot numbers, modes.

All are aggregates, so Spark computes partial results per task and merges
them after the shuffle; no group is ever collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.config import APPROX_QUANTILE_ACCURACY, WHISKER_IQR


def linear_trend(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Ordinary least-squares line of ``y`` on ``x`` per group: n, slope and
    intercept. A group whose x values are all equal gets NULL slope and
    intercept."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
    )


def with_fitted_line(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Rows with their group's slope, intercept and fitted value.

    The line table has one row per group, joined back on the group keys.
    """
    lines = linear_trend(df, by, x, y).drop("n")
    return df.join(lines, list(by), "left").withColumn(
        "fitted", F.col("intercept") + F.col("slope") * F.col(x).cast("double")
    )


def _quartiles(col: str, approx: bool) -> list[Column]:
    c = F.col(col).cast("double")
    if approx:
        q = F.percentile_approx(c, [0.25, 0.5, 0.75], APPROX_QUANTILE_ACCURACY)
    else:
        q = F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return [q[0].alias("q1"), q[1].alias("median"), q[2].alias("q3")]


def box_summary(df: DataFrame, by: Sequence[str], col: str, approx: bool = False) -> DataFrame:
    """Box-plot numbers per group: n, mean, quartiles, Tukey whiskers and
    the number of outliers.

    Quartiles interpolate linearly (exact) or come from a quantile sketch
    whose rank error is 1 / accuracy of n (``approx``). The whiskers are the
    most extreme values within 1.5 interquartile ranges of the box and never
    fall inside it, so a value lies beyond a whisker exactly when it lies
    beyond the 1.5 IQR fence on that side. One aggregate, one join back on
    the group keys and a second aggregate give everything.
    """
    value = F.col(col).cast("double")
    stats = df.groupBy(*by).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"), *_quartiles(col, approx)
    ).withColumn("_iqr", F.col("q3") - F.col("q1"))
    joined = df.select(*by, value.alias("_v")).join(stats.select(*by, "q1", "q3", "_iqr"), list(by), "inner")
    low_fence = F.col("q1") - F.lit(WHISKER_IQR) * F.col("_iqr")
    high_fence = F.col("q3") + F.lit(WHISKER_IQR) * F.col("_iqr")
    reach = joined.groupBy(*by).agg(
        F.min(F.when(F.col("_v") >= low_fence, F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_v") <= high_fence, F.col("_v"))).alias("_hi"),
        F.count(F.when((F.col("_v") < low_fence) | (F.col("_v") > high_fence), 1)).alias("outliers"),
    )
    return stats.join(reach, list(by), "inner").select(
        *by,
        "n",
        "mean",
        "q1",
        "median",
        "q3",
        F.least(F.col("q1"), F.col("_lo")).alias("whisker_low"),
        F.greatest(F.col("q3"), F.col("_hi")).alias("whisker_high"),
        "outliers",
    )


def box_outliers(df: DataFrame, summary: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """Rows whose value lies beyond its group's whiskers."""
    bounds = summary.select(*by, "whisker_low", "whisker_high")
    v = F.col(col).cast("double")
    return (
        df.join(bounds, list(by), "inner")
        .filter((v < F.col("whisker_low")) | (v > F.col("whisker_high")))
        .drop("whisker_low", "whisker_high")
    )


def group_mode(df: DataFrame, by: Sequence[str], col: str, out: str) -> DataFrame:
    """Most frequent non-NULL value per group; a tie goes to the smallest
    value. Counts are pre-aggregated per (group, value), then the winner is
    the minimum of (-count, value) per group."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(*by).agg(F.min(F.struct((-F.col("_n")).alias("k"), F.col(col).alias("v"))).alias("_best"))
    return best.select(*by, F.col("_best.v").alias(out))
