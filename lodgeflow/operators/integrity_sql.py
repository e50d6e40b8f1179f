"""Reference SQL (DuckDB) for the integrity checks in ``lodgeflow.operators.integrity``."""

from lodgeflow.operators.integrity import LENGTH_RULES, NOT_NULL_RULES, UNIQUE_RULES

CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS rule, CAST({c} AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in UNIQUE_RULES
)

CHECK_COLUMN_RULES_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, "
     f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM {t}" for t, c in NOT_NULL_RULES]
    + [f"SELECT '{t}', '{c}', 'max_length_100', CAST(count(*) FILTER (WHERE length({c}) > 100) AS BIGINT) FROM {t}"
       for t, c in LENGTH_RULES]
)

CHECK_REFERENCES_SQL = """
SELECT listing_id, 'pseudo_host_id' AS reference, pseudo_host_id AS value
FROM listing_facts f
WHERE pseudo_host_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pseudo_hosts p WHERE p.pseudo_host_id = f.pseudo_host_id)
UNION ALL
SELECT listing_id, 'neighbourhood_id', CAST(neighbourhood_id AS VARCHAR)
FROM listing_facts f
WHERE neighbourhood_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM neighbourhood_dim d WHERE d.neighbourhood_id = f.neighbourhood_id)
"""


def _missing(values_table: str, col: str, parent: str, parent_col: str, issue: str) -> str:
    return (
        f"SELECT DISTINCT '{issue}' AS issue, CAST(v.{col} AS VARCHAR) AS value FROM {values_table} v "
        f"WHERE v.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_col} = v.{col})"
    )


HOST_MAP_AUDIT_SQL = "\nUNION ALL\n".join([
    _missing("staged_listings", "host_id", "real_hosts", "host_id", "staged_host_not_real"),
    _missing("real_hosts", "host_id", "host_tokens", "host_id", "real_host_unmapped"),
    _missing("host_tokens", "host_id", "real_hosts", "host_id", "map_host_not_real"),
    _missing("host_tokens", "pseudo_host_id", "pseudo_hosts", "pseudo_host_id", "token_not_published"),
    _missing("pseudo_hosts", "pseudo_host_id", "host_tokens", "pseudo_host_id", "published_token_unmapped"),
    _missing("listing_facts", "pseudo_host_id", "host_tokens", "pseudo_host_id", "fact_token_unmapped"),
])

FACT_STAGING_RECONCILIATION_SQL = """
WITH s AS (
  SELECT s.*, t.pseudo_host_id AS s_token FROM staged_listings s LEFT JOIN host_tokens t ON t.host_id = s.host_id
),
f AS (
  SELECT f.*, d.neighbourhood_name AS f_name FROM listing_facts f
  LEFT JOIN neighbourhood_dim d ON d.neighbourhood_id = f.neighbourhood_id
),
j AS (
  SELECT coalesce(s.listing_id, f.listing_id) AS listing_id, s.listing_id IS NOT NULL AS in_s,
         f.listing_id IS NOT NULL AS in_f, s.s_token, f.pseudo_host_id AS f_token,
         s.neighbourhood_name IS DISTINCT FROM f.f_name OR s.room_type IS DISTINCT FROM f.room_type
           OR s.minimum_nights IS DISTINCT FROM f.minimum_nights
           OR s.review_scores_rating IS DISTINCT FROM f.review_scores_rating AS mismatch
  FROM s FULL OUTER JOIN f ON s.listing_id = f.listing_id
)
SELECT DISTINCT listing_id, kind FROM (
  SELECT listing_id, 'missing_in_fact' AS kind FROM j WHERE in_s AND NOT in_f
  UNION ALL SELECT listing_id, 'missing_in_staging' FROM j WHERE in_f AND NOT in_s
  UNION ALL SELECT listing_id, 'host_changed' FROM j WHERE in_s AND in_f AND (s_token IS NULL OR s_token IS DISTINCT FROM f_token)
  UNION ALL SELECT listing_id, 'value_mismatch' FROM j WHERE in_s AND in_f AND mismatch
)
"""

KEYED_HOST_TOKENS_SQL = """
SELECT DISTINCT host_id, substr(sha256('listings-test-secret:' || CAST(host_id AS VARCHAR)), 1, 32) AS pseudo_host_id
FROM real_hosts WHERE host_id IS NOT NULL
"""
