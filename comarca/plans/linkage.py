"""Linking department codes between the sources by province and name.

The census, the registry and the directory name the same departments, but not
always under the same code. Names are compared within a province only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.functions.codes import parent_code
from comarca.functions.text import name_key
from comarca.plans.census import recoded


def code_corrections(tidy: DataFrame, registry: DataFrame, centres: DataFrame) -> DataFrame:
    """Pairs of a census code that no listing uses and a listed code that the
    census lacks, in one province and with a name in common.

    Every source is counted per code and name first, so the joins see one row
    for each name of a department, however many rows carry it. ``people`` are
    the census's under ``census_id``; ``schools`` and ``centres`` the listings
    under ``listed_id``, repeats included.
    """
    name = name_key(F.col("department")).alias("name")
    census = tidy.groupBy("department_id", name).agg(F.sum("people").alias("people"))
    schools = registry.select(parent_code(F.col("locality_id")).alias("code"), name, F.lit(1).alias("schools"), F.lit(0).alias("centres"))
    places = centres.select(F.col("department_id").alias("code"), name, F.lit(0).alias("schools"), F.lit(1).alias("centres"))
    listed = schools.unionByName(places).where("code IS NOT NULL").groupBy("code", "name").agg(
        F.sum("schools").alias("schools"), F.sum("centres").alias("centres")
    )

    def unmatched(side: DataFrame, code: str, other: DataFrame, other_code: str) -> DataFrame:
        known = other.select(F.col(other_code).alias(code)).distinct()
        return side.join(known, code, "left_anti").withColumn("province", parent_code(F.col(code)))

    unlisted = unmatched(census.withColumnRenamed("department_id", "census_id"), "census_id", listed, "code")
    uncounted = unmatched(listed.withColumnRenamed("code", "listed_id"), "listed_id", census, "department_id")
    pairs = unlisted.select("province", "name", "census_id").join(
        uncounted.select("province", "name", "listed_id"), ["province", "name"]
    ).select("census_id", "listed_id").distinct()
    people = unlisted.groupBy("census_id").agg(F.sum("people").cast("bigint").alias("people"))
    counts = uncounted.groupBy("listed_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("schools", "centres")])
    return pairs.join(people, "census_id").join(counts, "listed_id").select("census_id", "listed_id", "people", "schools", "centres")


def department_repair(tidy: DataFrame, centres: DataFrame) -> DataFrame:
    """For each centre listed without a department code: the code that its
    province and department name stand for, and how many codes they could.

    Names come from the census, where a capital district is a name of the whole
    capital, and from the centres that have a code. A name shared by several
    departments of a province settles nothing and gives no code.
    """
    census = recoded(tidy.withColumn("given", F.col("department")), "given").select("department_id", F.col("given").alias("department"))
    known = census.unionByName(centres.where("department_id IS NOT NULL").select("department_id", "department"))
    known = known.distinct().select(
        parent_code(F.col("department_id")).alias("province_id"), name_key(F.col("department")).alias("name"), "department_id"
    )
    codes = known.where("name IS NOT NULL").distinct().groupBy("province_id", "name").agg(
        F.count(F.lit(1)).alias("candidates"), F.min("department_id").alias("department_id")
    )
    lost = centres.where("department_id IS NULL").select("source", "pos", "province_id", name_key(F.col("department")).alias("name"))
    return lost.join(codes, ["province_id", "name"], "left").select(
        "source",
        "pos",
        F.when(F.col("candidates") == 1, F.col("department_id")).alias("department_id"),
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
    )
