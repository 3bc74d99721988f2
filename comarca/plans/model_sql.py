"""DuckDB statements for the whole jobs: the row count of every
table the model job writes and of every report the reports job writes, each
from the statement of that table over the three raw tables."""

from __future__ import annotations

from comarca.plans import census_sql as cs
from comarca.plans import directory_sql as ds
from comarca.plans import registry_sql as rs
from comarca.plans import reports_sql as ps

# Levels of the model: 1 jardin, 2 primaria, 3 secundaria.
LEVEL_LOOKUP_ROWS = 3


def _counts(statements: dict[str, str]) -> str:
    parts = [f"SELECT '{name}' AS name, CAST(count(*) AS BIGINT) AS rows FROM ({sql}) t" for name, sql in statements.items()]
    return "\nUNION ALL\n".join(parts)


BUILD_MODEL_SQL = _counts(
    {
        "province_dim": ds.PROVINCE_DIM_SQL,
        "department_dim": ps.DEPARTMENT_DIM_SQL,
        "population_long": cs.POPULATION_LONG_SQL,
        "centre_table": ds.CENTRE_TABLE_SQL,
        "mail_dim": ds.MAIL_DIM_SQL,
        "centre_mail_bridge": ds.CENTRE_MAIL_BRIDGE_SQL,
        "school_table": rs.SCHOOL_TABLE_SQL,
        "school_level_bridge": rs.SCHOOL_LEVEL_BRIDGE_SQL,
    }
) + f"\nUNION ALL\nSELECT 'level_lookup', CAST({LEVEL_LOOKUP_ROWS} AS BIGINT)"

RUN_ALL_REPORTS_SQL = _counts(
    {
        "report_schools_by_level": ps.REPORT_SCHOOLS_BY_LEVEL_SQL,
        "report_large_centres": ps.REPORT_LARGE_CENTRES_SQL,
        "report_department_totals": ps.REPORT_DEPARTMENT_TOTALS_SQL,
        "report_mail_domain": ps.REPORT_MAIL_DOMAIN_SQL,
        "centres_by_province": ps.CENTRES_BY_PROVINCE_SQL,
        "school_population_trend": ps.SCHOOL_POPULATION_TREND_SQL,
        "school_distribution": ps.SCHOOL_DISTRIBUTION_SQL,
        "per_capita_rates": ps.PER_CAPITA_RATES_SQL,
    }
)

_MODEL = {
    "province_dim": ds.PROVINCE_DIM_SQL,
    "department_dim": ps.DEPARTMENT_DIM_SQL,
    "population_long": cs.POPULATION_LONG_SQL,
    "centre_table": ds.CENTRE_TABLE_SQL,
    "mail_dim": ds.MAIL_DIM_SQL,
    "centre_mail_bridge": ds.CENTRE_MAIL_BRIDGE_SQL,
    "level_lookup": "SELECT unnest([1, 2, 3]) AS level_id",
    "school_table": rs.SCHOOL_TABLE_SQL,
    "school_level_bridge": rs.SCHOOL_LEVEL_BRIDGE_SQL,
}


def _key(table: str, *columns: str) -> str:
    listed = ", ".join(columns)
    broken = " OR ".join([f"{c} IS NULL" for c in columns] + ["n > 1"])
    return f"""
SELECT '{table}' AS name, '{listed}' AS checked, 'key' AS kind, CAST(coalesce(sum(n) FILTER (WHERE {broken}), 0) AS BIGINT) AS violations
FROM (SELECT {listed}, count(*) AS n FROM {table}_t GROUP BY ALL) k"""


def _reference(table: str, column: str, target: str) -> str:
    return f"""
SELECT '{table}', '{column}', 'reference', count(*) FROM {table}_t t
WHERE NOT EXISTS (SELECT 1 FROM {target}_t o WHERE o.{column} = t.{column})"""


MODEL_KEY_CHECKS_SQL = "WITH " + ", ".join(f"{name}_t AS MATERIALIZED ({sql})" for name, sql in _MODEL.items()) + "\nUNION ALL".join(
    [
        _key("province_dim", "province_id"),
        _key("department_dim", "department_id"),
        _key("population_long", "department_id", "band"),
        _key("centre_table", "centre_id"),
        _key("mail_dim", "mail"),
        _key("level_lookup", "level_id"),
        _key("school_table", "school_id"),
        _key("school_level_bridge", "school_id", "level_id"),
        _reference("department_dim", "province_id", "province_dim"),
        _reference("population_long", "department_id", "department_dim"),
        _reference("centre_table", "department_id", "department_dim"),
        _reference("school_table", "department_id", "department_dim"),
        _reference("centre_mail_bridge", "centre_id", "centre_table"),
        _reference("centre_mail_bridge", "mail", "mail_dim"),
        _reference("school_level_bridge", "school_id", "school_table"),
        _reference("school_level_bridge", "level_id", "level_lookup"),
    ]
)
