"""DuckDB statements for the follow-ups on whole inputs; tests compare each with
its plan."""

from __future__ import annotations

from comarca.plans.census_sql import CENSUS_TIDY_SQL, POPULATION_WIDE_ALL_SQL
from comarca.plans.directory_sql import CENTRE_TABLE_SQL
from comarca.plans.registry_sql import SCHOOL_DEPARTMENT_SQL
from comarca.plans.reports_sql import DEPARTMENT_DIM_SQL, POPULATION_WIDE_SQL, REPORT_SCHOOLS_BY_LEVEL_SQL

REPORT_RECONCILIATION_SQL = f"""
WITH every AS ({POPULATION_WIDE_ALL_SQL}),
     items AS (
       SELECT 'people' AS kind, department_id, true AS mainstream, pop_total AS amount FROM every
       UNION ALL SELECT 'schools', {SCHOOL_DEPARTMENT_SQL}, coalesce(mainstream = '1', false), 1 FROM school_registry
       UNION ALL SELECT 'centres', department_id, true, 1 FROM ({CENTRE_TABLE_SQL}) c)
SELECT kind,
       CASE WHEN NOT mainstream THEN 'not mainstream'
            WHEN department_id IN (SELECT department_id FROM ({DEPARTMENT_DIM_SQL}) d) THEN 'reported'
            WHEN department_id IN (SELECT department_id FROM ({POPULATION_WIDE_SQL}) w) THEN 'no province'
            WHEN department_id IN (SELECT department_id FROM every) THEN 'missing band'
            ELSE 'unknown department' END AS outcome,
       count(DISTINCT department_id) AS departments, CAST(sum(amount) AS BIGINT) AS amount
FROM items GROUP BY ALL
"""

SCHOOL_DEMAND_OUTLOOK_SQL = f"""
WITH now AS (SELECT DISTINCT department_id, department, primaries, secondaries FROM ({REPORT_SCHOOLS_BY_LEVEL_SQL}) r),
     asked AS (
       SELECT department_id, department, 'primaria' AS level, primaries AS schools, 5 AS low, 12 AS high FROM now
       UNION ALL SELECT department_id, department, 'secundaria', secondaries, 13, 17 FROM now),
     people AS (
       SELECT CASE WHEN contains(department, 'Comuna') THEN 2000 WHEN department_id = 94015 THEN 94014
                   WHEN department_id = 94008 THEN 94007 ELSE department_id END AS department_id, age, sum(people) AS people
       FROM ({CENSUS_TIDY_SQL}) t WHERE age >= 0 GROUP BY ALL)
SELECT *, CASE WHEN schools > 0 THEN CAST(children AS DOUBLE) / schools END AS children_per_school
FROM (
  SELECT a.department_id, a.department, a.level, y.year, CAST(coalesce(sum(p.people), 0) AS BIGINT) AS children, a.schools
  FROM asked a CROSS JOIN range(6) y(year)
  LEFT JOIN people p ON p.department_id = a.department_id AND p.age BETWEEN a.low - y.year AND a.high - y.year
  GROUP BY a.department_id, a.department, a.level, y.year, a.schools) c
"""
