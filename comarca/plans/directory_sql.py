"""DuckDB statements for the directory queries, over the raw
``culture_centres`` table; tests compare each with its plan."""

from __future__ import annotations

from comarca.config import WHITE_SPACE

_WS = "".join(f"\\x{{{ord(c):x}}}" for c in WHITE_SPACE)

PROVINCE_DIM_SQL = """
SELECT DISTINCT province_id,
       CASE WHEN contains(province, 'Ciudad') THEN 'CABA'
            WHEN contains(province, 'Tierra') THEN 'Tierra del Fuego'
            ELSE province END AS province
FROM culture_centres
"""

# Listings keyed by rank in (source, pos) order, department and capacity filled.
_KEYED = """
SELECT CAST(row_number() OVER (ORDER BY source, pos) - 1 AS BIGINT) AS centre_id,
       source, pos,
       CAST(coalesce(department_id, 0) AS BIGINT) AS department_id,
       CASE WHEN capacity IS NULL OR isnan(capacity) THEN 0 ELSE CAST(floor(capacity) AS BIGINT) END AS capacity,
       mail
FROM culture_centres
"""

CENTRE_TABLE_SQL = f"SELECT centre_id, department_id, capacity FROM ({_KEYED}) k"

MAIL_TOKENS_SQL = f"""
SELECT source, pos,
       unnest(CASE WHEN toks IS NULL OR len(toks) = 0 THEN [NULL::VARCHAR] ELSE toks END) AS token
FROM (SELECT source, pos, regexp_extract_all(mail, '[^{_WS}]+') AS toks FROM culture_centres) c
"""

# One row per address token occurrence, with the listing's key and department.
_LINKS = f"""
SELECT centre_id, department_id, unnest(regexp_extract_all(mail, '[^{_WS}]+')) AS mail
FROM ({_KEYED}) k
"""

ADDRESS_LINKS_SQL = f"SELECT * FROM ({_LINKS}) l WHERE contains(mail, '@')"
_ADDRESS_LINKS = ADDRESS_LINKS_SQL

MAIL_DIM_SQL = f"""
SELECT mail, lower(regexp_extract(mail, '@([^.]+)', 1)) AS domain
FROM (SELECT DISTINCT mail FROM ({_ADDRESS_LINKS}) a) d
"""

MAIL_DIM_V1_SQL = f"""
SELECT mail, lower(regexp_extract(mail, '@([^.@]*)', 1)) AS domain
FROM (SELECT DISTINCT mail FROM ({_ADDRESS_LINKS}) a) d
"""

CENTRE_MAIL_BRIDGE_SQL = f"SELECT centre_id, mail FROM ({_ADDRESS_LINKS}) a"

MAIL_REJECTS_SQL = f"""
SELECT source, pos, token, CASE WHEN token IS NULL THEN 'empty' ELSE 'no_at' END AS reason
FROM ({MAIL_TOKENS_SQL}) t
WHERE token IS NULL OR NOT contains(token, '@')
"""

SHARED_MAIL_ADDRESSES_SQL = f"""
SELECT mail, count(DISTINCT centre_id) AS centres, count(*) AS links, count(DISTINCT department_id) AS departments
FROM ({_ADDRESS_LINKS}) a
GROUP BY mail
HAVING count(DISTINCT centre_id) >= 2
"""

DOMAIN_LINK_COUNTS_SQL = f"""
SELECT department_id, lower(regexp_extract(mail, '@([^.]+)', 1)) AS domain,
       count(*) AS links, count(DISTINCT centre_id) AS centres
FROM ({_ADDRESS_LINKS}) a
GROUP BY 1, 2
"""

_CONTENT = (
    "province_id, province, department_id, department, name, address, postcode, phone, mail, "
    "latitude, longitude, capacity, management, year_opened, year_updated, notes"
)

CENTRE_REPEAT_LISTINGS_SQL = f"""
SELECT source AS first_source, pos AS first_pos, name, department_id, copies
FROM (
  SELECT source, pos, name, department_id,
         row_number() OVER (PARTITION BY {_CONTENT} ORDER BY source, pos) AS rn,
         count(*) OVER (PARTITION BY {_CONTENT}) AS copies
  FROM culture_centres
) g
WHERE rn = 1 AND copies >= 2
"""

CENTRE_SEATS_BY_DEPARTMENT_SQL = """
SELECT department_id, count(*) AS listings,
       CAST(coalesce(sum(floor(capacity)) FILTER (WHERE capacity IS NOT NULL AND NOT isnan(capacity)), 0) AS BIGINT) AS seats,
       count(*) FILTER (WHERE capacity IS NULL OR isnan(capacity)) AS unknown
FROM culture_centres
GROUP BY department_id
"""

CENTRE_MAIL_QUALITY_SQL = f"""
SELECT department_id, count(*) AS listings,
       count(*) FILTER (WHERE addresses > 0) AS with_address,
       count(*) FILTER (WHERE tokens > 0 AND addresses = 0) AS malformed_only,
       count(*) FILTER (WHERE tokens = 0) AS no_mail,
       CAST(sum(addresses) AS BIGINT) AS address_links
FROM (
  SELECT CAST(coalesce(department_id, 0) AS BIGINT) AS department_id,
         coalesce(len(toks), 0) AS tokens,
         coalesce(len(list_filter(toks, lambda t: contains(t, '@'))), 0) AS addresses
  FROM (SELECT department_id, regexp_extract_all(mail, '[^{_WS}]+') AS toks FROM culture_centres) c
) l
GROUP BY 1
"""

CONTACT_LIST_SQL = f"""
WITH pieces AS (
  SELECT DISTINCT source, pos, department_id, name, regexp_replace(lower(piece), '\\.+$', '') AS mail
  FROM (SELECT source, pos, department_id, name, unnest(regexp_extract_all(mail, '[^{_WS},;]+')) AS piece FROM culture_centres) p
)
SELECT mail, count(*) AS listings, count(DISTINCT department_id) AS departments, first(name ORDER BY source, pos) AS name
FROM pieces
WHERE regexp_full_match(mail, '[^@]+@[^@.]+(\\.[^@.]+)+')
GROUP BY mail
"""
