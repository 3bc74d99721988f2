"""DuckDB statements for the school registry queries, over the
raw ``school_registry`` table; tests compare each with its plan."""

from __future__ import annotations

_DEPARTMENT = (
    "CASE WHEN contains(department, 'Comuna') THEN 2000 "
    "ELSE CAST(floor(locality_id / 1000) AS BIGINT) END"
)

SCHOOL_TABLE_FLAGS_SQL = f"""
SELECT school_id, {_DEPARTMENT} AS department_id,
       CAST(CASE WHEN coalesce(nursery = '1', false) OR coalesce(preschool = '1', false) THEN 1 ELSE 0 END AS INTEGER) AS kindergarten,
       CAST(CASE WHEN coalesce(primary_school = '1', false) THEN 1 ELSE 0 END AS INTEGER) AS "primary",
       CAST(CASE WHEN coalesce(secondary_school = '1', false) OR coalesce(technical = '1', false) THEN 1 ELSE 0 END AS INTEGER) AS secondary
FROM school_registry
WHERE mainstream = '1'
"""

# Department code of a registry listing, capital districts merged.
SCHOOL_DEPARTMENT_SQL = _DEPARTMENT

SCHOOL_TABLE_SQL = f"SELECT school_id, {_DEPARTMENT} AS department_id FROM school_registry WHERE mainstream = '1'"

# One row per mainstream listing and level offered, with its department.
SCHOOL_LEVELS_SQL = f"""
SELECT school_id, department_id, CAST(1 AS BIGINT) AS level_id FROM ({SCHOOL_TABLE_FLAGS_SQL}) f WHERE kindergarten = 1
UNION ALL
SELECT school_id, department_id, CAST(2 AS BIGINT) FROM ({SCHOOL_TABLE_FLAGS_SQL}) f WHERE "primary" = 1
UNION ALL
SELECT school_id, department_id, CAST(3 AS BIGINT) FROM ({SCHOOL_TABLE_FLAGS_SQL}) f WHERE secondary = 1
"""

SCHOOL_LEVEL_BRIDGE_SQL = f"SELECT school_id, level_id FROM ({SCHOOL_LEVELS_SQL}) l"

SCHOOL_ID_REPEATS_SQL = """
SELECT school_id, count(*) AS listings, count(*) FILTER (WHERE mainstream = '1') AS mainstream_listings
FROM school_registry
GROUP BY school_id
HAVING count(*) > 1
"""

SCHOOLS_BY_PROVINCE_LEVEL_SQL = f"""
SELECT CAST(floor(department_id / 1000) AS BIGINT) AS province_id, level_id, count(*) AS schools
FROM ({SCHOOL_LEVELS_SQL}) l
GROUP BY 1, 2
"""
