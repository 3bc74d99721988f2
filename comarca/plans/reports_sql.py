"""DuckDB statements for the reports, chart datasets and
follow-ups, built from the census, directory and registry statements over
the three raw tables; tests compare each with its plan."""

from __future__ import annotations

from comarca.plans.census_sql import POPULATION_WIDE_SQL
from comarca.plans.directory_sql import ADDRESS_LINKS_SQL, CENTRE_TABLE_SQL, PROVINCE_DIM_SQL
from comarca.plans.registry_sql import SCHOOL_DEPARTMENT_SQL, SCHOOL_LEVELS_SQL, SCHOOL_TABLE_SQL

_BASE = f"""
WITH pw AS ({POPULATION_WIDE_SQL}),
     pd AS ({PROVINCE_DIM_SQL}),
     deps AS (SELECT pw.*, pd.province FROM pw JOIN pd ON pd.province_id = pw.province_id),
     sch AS (SELECT department_id, count(*) AS schools FROM ({SCHOOL_TABLE_SQL}) s GROUP BY 1),
     cen AS (SELECT department_id, count(*) AS centres,
                    count(*) FILTER (WHERE capacity > 100) AS large_centres
             FROM ({CENTRE_TABLE_SQL}) c GROUP BY 1),
     lv AS (SELECT department_id,
                   count(*) FILTER (WHERE level_id = 1) AS kindergartens,
                   count(*) FILTER (WHERE level_id = 2) AS primaries,
                   count(*) FILTER (WHERE level_id = 3) AS secondaries
            FROM ({SCHOOL_LEVELS_SQL}) l GROUP BY 1),
     links AS (SELECT department_id, mail FROM ({ADDRESS_LINKS_SQL}) a),
     r1 AS (SELECT d.province, d.department, d.department_id,
                   coalesce(lv.kindergartens, 0) AS kindergartens, d.pop_kindergarten,
                   coalesce(lv.primaries, 0) AS primaries, d.pop_primary,
                   coalesce(lv.secondaries, 0) AS secondaries, d.pop_secondary
            FROM deps d LEFT JOIN lv ON lv.department_id = d.department_id),
     r3 AS (SELECT d.province, d.department, d.department_id,
                   coalesce(sch.schools, 0) AS schools, coalesce(cen.centres, 0) AS centres, d.pop_total
            FROM deps d LEFT JOIN sch ON sch.department_id = d.department_id
                        LEFT JOIN cen ON cen.department_id = d.department_id),
     lvl AS (SELECT province, department, department_id, 'jardin' AS level, pop_kindergarten AS people, kindergartens AS schools FROM r1
             UNION ALL SELECT province, department, department_id, 'primaria', pop_primary, primaries FROM r1
             UNION ALL SELECT province, department, department_id, 'secundaria', pop_secondary, secondaries FROM r1),
     box AS (SELECT province, count(schools) AS n, avg(schools) AS mean,
                    quantile_cont(schools, 0.25) AS q1, quantile_cont(schools, 0.5) AS median,
                    quantile_cont(schools, 0.75) AS q3
             FROM r3 GROUP BY province),
     reach AS (SELECT b.province,
                      min(r3.schools) FILTER (WHERE r3.schools >= b.q1 - 1.5 * (b.q3 - b.q1)) AS lo,
                      max(r3.schools) FILTER (WHERE r3.schools <= b.q3 + 1.5 * (b.q3 - b.q1)) AS hi
               FROM box b JOIN r3 ON r3.province = b.province GROUP BY b.province),
     whisk AS (SELECT b.*, least(b.q1, r.lo) AS whisker_low, greatest(b.q3, r.hi) AS whisker_high
               FROM box b JOIN reach r ON r.province = b.province)
"""

REPORT_SCHOOLS_BY_LEVEL_SQL = _BASE + "SELECT * FROM r1"

REPORT_LARGE_CENTRES_SQL = _BASE + """
SELECT d.province, d.department, d.department_id, coalesce(cen.large_centres, 0) AS large_centres
FROM deps d LEFT JOIN cen ON cen.department_id = d.department_id
"""

REPORT_DEPARTMENT_TOTALS_SQL = _BASE + "SELECT * FROM r3"

REPORT_DEPARTMENT_TOTALS_NULLS_SQL = _BASE + """
SELECT d.province, d.department, d.department_id, sch.schools, cen.centres, d.pop_total
FROM deps d LEFT JOIN sch ON sch.department_id = d.department_id
            LEFT JOIN cen ON cen.department_id = d.department_id
"""

REPORT_DEPARTMENT_TOTALS_V1_SQL = _BASE + """
SELECT d.province, d.department, d.department_id, coalesce(sch.schools, 0) AS schools,
       coalesce(cen.centres, 0) AS centres, p.pop_total
FROM deps d
JOIN pw p ON p.pop_kindergarten = d.pop_kindergarten AND p.pop_primary = d.pop_primary
         AND p.pop_secondary = d.pop_secondary
LEFT JOIN sch ON sch.department_id = d.department_id
LEFT JOIN cen ON cen.department_id = d.department_id
"""

REPORT_MAIL_DOMAIN_SQL = _BASE + """
SELECT d.province, d.department, d.department_id, m.domain
FROM deps d LEFT JOIN (
  SELECT department_id, max(lower(regexp_extract(mail, '@([^.]+)', 1))) AS domain FROM links GROUP BY 1
) m ON m.department_id = d.department_id
"""

REPORT_MAIL_DOMAIN_V1_SQL = _BASE + """
SELECT d.province, d.department, d.department_id, m.domain
FROM deps d LEFT JOIN (
  SELECT department_id, max(lower(regexp_extract(mail, '@([^.@]*)', 1))) AS domain FROM links GROUP BY 1
) m ON m.department_id = d.department_id
"""

REPORT_MAIL_DOMAIN_MODE_SQL = _BASE + """
SELECT d.province, d.department, d.department_id, m.domain
FROM deps d LEFT JOIN (
  SELECT department_id, domain FROM (
    SELECT department_id, domain,
           row_number() OVER (PARTITION BY department_id ORDER BY count(*) DESC, domain) AS rn
    FROM (SELECT department_id, lower(regexp_extract(mail, '@([^.]+)', 1)) AS domain FROM links) x
    GROUP BY department_id, domain
  ) ranked WHERE rn = 1
) m ON m.department_id = d.department_id
"""

DEPARTMENT_FIGURES_SQL = _BASE + """
SELECT r1.*, coalesce(cen.large_centres, 0) AS large_centres, r3.schools, r3.centres, r3.pop_total, m.domain
FROM r1
JOIN r3 ON r3.department_id = r1.department_id AND r3.province = r1.province
LEFT JOIN cen ON cen.department_id = r1.department_id
LEFT JOIN (
  SELECT department_id, max(lower(regexp_extract(mail, '@([^.]+)', 1))) AS domain FROM links GROUP BY 1
) m ON m.department_id = r1.department_id
"""

CENTRES_BY_PROVINCE_SQL = _BASE + "SELECT province, CAST(sum(centres) AS BIGINT) AS centres FROM r3 GROUP BY province"

PROVINCE_TOTALS_SQL = _BASE + """
SELECT province, count(*) AS departments, CAST(sum(schools) AS BIGINT) AS schools,
       CAST(sum(centres) AS BIGINT) AS centres, CAST(sum(pop_total) AS BIGINT) AS pop_total
FROM r3 GROUP BY province
"""

_LINE = """
CASE WHEN count(DISTINCT people) > 1 THEN regr_slope(schools, people) END AS slope,
CASE WHEN count(DISTINCT people) > 1 THEN regr_intercept(schools, people) END AS intercept
"""

SCHOOL_POPULATION_TREND_SQL = _BASE + f"""
, line AS (SELECT level, {_LINE} FROM lvl GROUP BY level)
SELECT l.province, l.department, l.department_id, l.level, l.people, l.schools,
       line.slope, line.intercept, line.intercept + line.slope * l.people AS fitted
FROM lvl l JOIN line ON line.level = l.level
"""

SCHOOL_TREND_BY_PROVINCE_SQL = _BASE + f"""
SELECT province, level, count(*) AS n, {_LINE} FROM lvl GROUP BY province, level
"""

LEVEL_RATES_SQL = _BASE + """
SELECT province, department, department_id, level, people, schools,
       CASE WHEN people <> 0 THEN CAST(1000 AS DOUBLE) * schools / people END AS schools_per_1000
FROM lvl
"""

LEVEL_COVERAGE_GAPS_SQL = _BASE + """
SELECT province, department, department_id, level, people
FROM lvl
WHERE schools = 0 AND people > 0
"""

SCHOOL_DISTRIBUTION_SQL = _BASE + """
SELECT w.province, w.n, w.mean, w.q1, w.median, w.q3, w.whisker_low, w.whisker_high,
       count(*) FILTER (WHERE r3.schools < w.whisker_low OR r3.schools > w.whisker_high) AS outliers
FROM whisk w JOIN r3 ON r3.province = w.province
GROUP BY ALL
"""

SCHOOL_DISTRIBUTION_OUTLIERS_SQL = _BASE + """
SELECT r3.province, r3.department, r3.department_id, r3.schools
FROM r3 JOIN whisk w ON w.province = r3.province
WHERE r3.schools < w.whisker_low OR r3.schools > w.whisker_high
"""

_RATES = """
SELECT department, department_id,
       CASE WHEN pop_total <> 0 THEN CAST(1000 AS DOUBLE) * schools / pop_total END AS schools_per_1000,
       CASE WHEN pop_total <> 0 THEN CAST(1000 AS DOUBLE) * centres / pop_total END AS centres_per_1000
FROM r3
"""

PER_CAPITA_RATES_SQL = _BASE + _RATES + " WHERE centres > 0"

PER_CAPITA_RATES_ALL_SQL = _BASE + _RATES

DEPARTMENT_COVERAGE_GAPS_SQL = _BASE + """
SELECT province, department, department_id, schools, centres, pop_total,
       schools = 0 AS no_school, centres = 0 AS no_centre
FROM r3 WHERE schools = 0 OR centres = 0
"""

ORPHAN_LISTINGS_SQL = _BASE + f"""
SELECT 'school' AS listing, department_id, count(*) AS "rows"
FROM ({SCHOOL_TABLE_SQL}) s WHERE department_id NOT IN (SELECT department_id FROM deps) GROUP BY department_id
UNION ALL
SELECT 'centre', department_id, count(*)
FROM ({CENTRE_TABLE_SQL}) c WHERE department_id NOT IN (SELECT department_id FROM deps) GROUP BY department_id
"""

DEPARTMENT_DIM_SQL = _BASE + "SELECT department_id, province_id, department FROM deps"

DEPARTMENT_DIM_WIDE_SQL = _BASE + """
SELECT province, department, department_id, pop_kindergarten, pop_primary, pop_secondary FROM deps
"""

POPULATION_WITHOUT_PROVINCE_SQL = _BASE + """
SELECT province_id, department_id, department, pop_total FROM pw
WHERE province_id NOT IN (SELECT province_id FROM pd)
"""

REPORT_CSV_EXPORT_SQL = _BASE + """
SELECT CAST(row_number() OVER (ORDER BY schools DESC NULLS LAST, centres DESC NULLS LAST,
                                province ASC NULLS LAST, department ASC NULLS LAST, department_id) - 1 AS BIGINT) AS "index",
       province, department, department_id, schools, centres, pop_total
FROM r3
"""

REGISTRY_SECTOR_MIX_SQL = _BASE + f"""
, mix AS (
  SELECT {SCHOOL_DEPARTMENT_SQL} AS department_id, sector, area_type, count(*) AS schools
  FROM school_registry WHERE mainstream = '1' GROUP BY 1, 2, 3
)
SELECT d.province, d.department, d.department_id, m.sector, m.area_type, m.schools,
       m.schools / sum(m.schools) OVER (PARTITION BY m.department_id) AS share
FROM deps d JOIN mix m ON m.department_id = d.department_id
"""

CENTRE_MANAGEMENT_MIX_SQL = _BASE + """
, mg AS (
  SELECT CAST(coalesce(department_id, 0) AS BIGINT) AS department_id, management, count(*) AS centres,
         CAST(sum(CASE WHEN capacity IS NULL OR isnan(capacity) THEN 0 ELSE floor(capacity) END) AS BIGINT) AS seats
  FROM culture_centres GROUP BY 1, 2
)
SELECT d.province, d.department, d.department_id, m.management, m.centres, m.seats,
       m.centres / sum(m.centres) OVER (PARTITION BY m.department_id) AS share
FROM deps d JOIN mg m ON m.department_id = d.department_id
"""

CENTRE_CAPACITY_BANDS_SQL = _BASE + """
, known AS (
  SELECT coalesce(department_id, 0) AS department_id, CASE WHEN NOT isnan(capacity) THEN floor(capacity) END AS seats
  FROM culture_centres)
SELECT d.province, d.department, d.department_id,
       count(k.department_id) FILTER (WHERE seats IS NULL) AS unknown,
       count(*) FILTER (WHERE seats <= 100) AS up_to_threshold,
       count(*) FILTER (WHERE seats > 100) AS above_threshold
FROM deps d LEFT JOIN known k ON k.department_id = d.department_id
GROUP BY ALL
"""

# Every place with every large centre, by the haversine formula.
LARGE_CENTRE_ACCESS_SQL = _BASE + """
, places AS (
  SELECT CAST(coalesce(department_id, 0) AS BIGINT) AS department_id, radians(latitude) AS lat, radians(longitude) AS lon,
         capacity IS NOT NULL AND NOT isnan(capacity) AND floor(capacity) > 100 AS large
  FROM culture_centres
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
spots AS (SELECT DISTINCT lat, lon FROM places),
nearest AS (
  SELECT s.lat, s.lon, min(12742 * asin(sqrt(least(1, pow(sin((l.lat - s.lat) / 2), 2)
                           + cos(s.lat) * cos(l.lat) * pow(sin((l.lon - s.lon) / 2), 2))))) AS km
  FROM spots s, (SELECT DISTINCT lat, lon FROM places WHERE large) l
  GROUP BY s.lat, s.lon)
SELECT d.province, d.department, d.department_id, count(p.lat) AS places, avg(n.km) AS mean_km, max(n.km) AS max_km
FROM deps d
LEFT JOIN places p ON p.department_id = d.department_id
LEFT JOIN nearest n ON n.lat = p.lat AND n.lon = p.lon
GROUP BY d.province, d.department, d.department_id, d.pop_total
"""

CENTRE_SCHOOL_RELATION_SQL = _BASE + """
, rates AS (
  SELECT province, 1000.0::DOUBLE * schools / pop_total AS a, 1000.0::DOUBLE * centres / pop_total AS b
  FROM r3 WHERE centres > 0 AND pop_total > 0),
grouped AS (SELECT * FROM rates UNION ALL SELECT NULL, a, b FROM rates),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY province ORDER BY a) + (count(*) OVER (PARTITION BY province, a) - 1) / 2.0 AS ra,
            rank() OVER (PARTITION BY province ORDER BY b) + (count(*) OVER (PARTITION BY province, b) - 1) / 2.0 AS rb
  FROM grouped)
SELECT province, count(*) AS departments,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN round(corr(a, b), 6) END AS correlation,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN round(corr(ra::DOUBLE, rb::DOUBLE), 6) END AS rank_correlation
FROM ranked GROUP BY province
"""
