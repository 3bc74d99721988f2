"""Nearest neighbours on the sphere, without comparing all pairs.

Places are points of the unit sphere in space, where neither the date line nor
the poles are special. Space is cut into cubes, each into 64 smaller ones at
the next level. A place starts with the largest cubes that hold a target and
keeps, from level to level, only those that can hold the nearest one: a cube
whose closest corner is farther off than the far corner of another is out. So a
crowd of targets far away costs a place a few cubes, not a row for each.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Levels of cubes; those of the last are about 12 m wide on the Earth.
LEVELS = 10
# Levels with at most about 24,000 cubes on the sphere, small enough to send to
# every task whatever the input.
_SMALL_LEVELS = 3
_AXES = ("x", "y", "z")


def _on_sphere(points: DataFrame) -> DataFrame:
    """Distinct (latitude, longitude) with their place in space."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return points.select("latitude", "longitude").distinct().withColumns(axes)


def _cube(axis: str, level: int) -> Column:
    cubes = 4**level
    return F.least(F.floor((F.col(axis) + 1) * (cubes / 2)), F.lit(cubes - 1)).cast("bigint")


def _haversine(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Grows with the distance of two places; exact for close ones too."""
    lat1, lat2 = F.radians(lat1), F.radians(lat2)
    return F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)


def nearest_km(points: DataFrame, targets: DataFrame, levels: int = LEVELS) -> DataFrame:
    """(latitude, longitude, km): for each distinct place in ``points``, the
    great-circle distance to the nearest of ``targets``, 0 for a target itself.
    Both have latitude and longitude in degrees; without targets there are no rows.
    """
    targets = _on_sphere(targets)
    found = _on_sphere(points).withColumns({f"c{a}": F.lit(0).cast("bigint") for a in _AXES})
    cubes = [f"c{a}" for a in _AXES]
    for level in range(1, levels + 1):
        smaller = targets.select(*[_cube(a, level).alias(f"n{a}") for a in _AXES]).distinct()
        smaller = smaller.withColumns({f"c{a}": F.shiftright(f"n{a}", 2) for a in _AXES})
        found = found.join(F.broadcast(smaller) if level <= _SMALL_LEVELS else smaller, cubes)
        half = 1 / 4**level
        off = [F.abs(F.col(a) + 1 - (2 * F.col(f"n{a}") + 1) * half) for a in _AXES]
        nearest = reduce(add, [F.pow(F.greatest(o - half, F.lit(0.0)), 2) for o in off])
        farthest = reduce(add, [F.pow(o + half, 2) for o in off])
        least = F.min("_farthest").over(Window.partitionBy("latitude", "longitude"))
        found = found.select("latitude", "longitude", *_AXES, *[F.col(f"n{a}").alias(f"c{a}") for a in _AXES], nearest.alias("_nearest"), farthest.alias("_farthest"))
        # the margin covers rounding
        found = found.withColumn("_least", least).where(F.col("_nearest") <= F.col("_least") * (1 + 1e-9) + 1e-15).drop("_nearest", "_farthest", "_least")
    ends = targets.select(F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), *[_cube(a, levels).alias(f"c{a}") for a in _AXES])
    apart = _haversine(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    return found.join(ends, cubes).groupBy("latitude", "longitude").agg(F.min(apart).alias("_a")).select(
        "latitude", "longitude", (2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least("_a", F.lit(1.0))))).alias("km")
    )
