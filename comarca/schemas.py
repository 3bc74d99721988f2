"""Declared schemas of the raw inputs and the model tables.

Inputs are read with these types instead of inferring them, so a column that
is text in one file and numeric in another cannot change the plan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, I = StringType(), LongType(), DoubleType(), IntegerType()

# Sectioned census sheets: cell grid with its file and 0-based row position.
CENSUS_CELLS = _struct(
    ("source", S), ("pos", L), ("c0", S), ("c1", S), ("c2", S), ("c3", S),
)

# Census sheets delivered again with corrections: as above, with the number of
# the delivery (2 for the first correction of a sheet).
CENSUS_REVISIONS = _struct(
    ("source", S), ("edition", L), ("pos", L), ("c0", S), ("c1", S), ("c2", S), ("c3", S),
)

# School registry listings.
SCHOOL_REGISTRY = _struct(
    ("school_id", L), ("source", S), ("pos", L), ("province", S), ("name", S),
    ("sector", S), ("area_type", S), ("address", S), ("locality_id", L),
    ("locality", S), ("department", S), ("phone", S), ("mainstream", S),
    ("nursery", S), ("preschool", S), ("primary_school", S),
    ("secondary_school", S), ("technical", S), ("adult", S), ("special", S),
)

# Directory of cultural centres.
CULTURE_CENTRES = _struct(
    ("source", S), ("pos", L), ("province_id", L), ("province", S),
    ("department_id", L), ("department", S), ("name", S), ("address", S),
    ("postcode", S), ("phone", S), ("mail", S), ("latitude", D),
    ("longitude", D), ("capacity", D), ("management", S), ("year_opened", I),
    ("year_updated", I), ("notes", S),
)

RAW_TABLES = {
    "census_cells": CENSUS_CELLS,
    "census_revisions": CENSUS_REVISIONS,
    "school_registry": SCHOOL_REGISTRY,
    "culture_centres": CULTURE_CENTRES,
}

# Model tables written by the normalisation job.
MODEL_TABLES = {
    "province_dim": _struct(("province_id", L), ("province", S)),
    "department_dim": _struct(("department_id", L), ("province_id", L), ("department", S)),
    "population_long": _struct(("department_id", L), ("band", S), ("people", L)),
    "centre_table": _struct(("centre_id", L), ("department_id", L), ("capacity", L)),
    "mail_dim": _struct(("mail", S), ("domain", S)),
    "centre_mail_bridge": _struct(("centre_id", L), ("mail", S)),
    "school_table": _struct(("school_id", L), ("department_id", L)),
    "level_lookup": _struct(("level_id", L), ("level", S)),
    "school_level_bridge": _struct(("school_id", L), ("level_id", L)),
}


def without(schema: StructType, *names: str) -> StructType:
    """The schema minus the named fields."""
    return StructType([f for f in schema.fields if f.name not in names])
