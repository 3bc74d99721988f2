"""DuckDB statements for the links between department codes, over the raw
tables; tests compare each with its plan."""

from __future__ import annotations

from comarca.config import WHITE_SPACE
from comarca.plans.census_sql import CENSUS_TIDY_SQL

_WS = "".join(f"\\x{{{ord(c):x}}}" for c in WHITE_SPACE)
_NAME = f"nullif(lower(trim(regexp_replace(department, '[{_WS}]+', ' ', 'g'))), '')"

CODE_CORRECTIONS_SQL = f"""
WITH tidy AS ({CENSUS_TIDY_SQL}),
     listed AS (
       SELECT CAST(floor(locality_id / 1000) AS BIGINT) AS code, {_NAME} AS name, 1 AS school FROM school_registry
       UNION ALL SELECT department_id, {_NAME}, 0 FROM culture_centres),
     pairs AS (
       SELECT DISTINCT t.department_id AS census_id, l.code AS listed_id
       FROM (SELECT DISTINCT department_id, {_NAME} AS name FROM tidy) t
       JOIN (SELECT DISTINCT code, name FROM listed) l
         ON l.name = t.name AND floor(l.code / 1000) = floor(t.department_id / 1000)
       WHERE t.department_id NOT IN (SELECT code FROM listed WHERE code IS NOT NULL)
         AND l.code NOT IN (SELECT department_id FROM tidy))
SELECT census_id, listed_id,
       (SELECT CAST(sum(people) AS BIGINT) FROM tidy WHERE department_id = census_id) AS people,
       (SELECT count(*) FROM listed WHERE code = listed_id AND school = 1) AS schools,
       (SELECT count(*) FROM listed WHERE code = listed_id AND school = 0) AS centres
FROM pairs
"""

DEPARTMENT_REPAIR_SQL = f"""
WITH known AS (
  SELECT CASE WHEN contains(department, 'Comuna') THEN 2000 WHEN department_id = 94015 THEN 94014
              WHEN department_id = 94008 THEN 94007 ELSE department_id END AS code, {_NAME} AS name
  FROM ({CENSUS_TIDY_SQL}) t
  UNION SELECT department_id, {_NAME} FROM culture_centres WHERE department_id IS NOT NULL)
SELECT c.source, c.pos, CASE WHEN count(DISTINCT k.code) = 1 THEN min(k.code) END AS department_id,
       count(DISTINCT k.code) AS candidates
FROM (SELECT source, pos, province_id, {_NAME} AS name FROM culture_centres WHERE department_id IS NULL) c
LEFT JOIN known k ON k.name = c.name AND floor(k.code / 1000) = c.province_id
GROUP BY c.source, c.pos
"""
