"""Reference SQL (DuckDB) for the profiles and audits in ``lodgeflow.operators.profile``."""

from lodgeflow import schemas as S
from lodgeflow.operators.sql_parts import CLEAN_CTES, present

_CELLS = "\n  UNION ALL\n".join(
    f"  SELECT snapshot_date, '{c}' AS column_name, {c} AS value FROM listing_snapshot_rows" for c in S.RAW_FIELDS
)

RAW_COLUMN_PROFILE_SQL = f"""
WITH cells AS (
{_CELLS}
)
SELECT snapshot_date, column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE NOT {present('value')}) AS BIGINT) AS missing,
       CAST(count(DISTINCT CASE WHEN {present('value')} THEN value END) AS BIGINT) AS distinct_present
FROM cells GROUP BY ALL
"""

LANDING_AUDIT_SQL = f"""
WITH f AS (
  SELECT source_file, any_value(snapshot_date) AS snapshot_date, max(landed_at) AS landed_at,
         CAST(count(*) AS BIGINT) AS rows,
         CAST(count(*) FILTER (WHERE CAST(try_strptime(last_scraped, '%Y-%m-%d') AS DATE) < snapshot_date - INTERVAL 7 DAY)
              AS BIGINT) AS stale_rows,
         CAST(count(DISTINCT CASE WHEN {present('id')} THEN id END) AS BIGINT) AS distinct_ids
  FROM listing_snapshot_rows GROUP BY source_file
)
SELECT source_file, snapshot_date, landed_at, rows, stale_rows,
       EXISTS (SELECT 1 FROM f f2 WHERE f2.snapshot_date > f.snapshot_date AND f2.landed_at < f.landed_at) AS out_of_order,
       distinct_ids
FROM f
"""

PENDING_NEIGHBOURHOODS_SQL = f"""
WITH {CLEAN_CTES}
SELECT neighbourhood_name, min(snapshot_date) AS first_snapshot, CAST(count(*) AS BIGINT) AS clean_rows,
       CAST(length(neighbourhood_name) AS INTEGER) AS name_length
FROM clean
WHERE neighbourhood_name NOT IN (SELECT neighbourhood_name FROM neighbourhood_dim WHERE neighbourhood_name IS NOT NULL)
GROUP BY neighbourhood_name
"""

STALE_STAGED_LISTINGS_SQL = f"""
WITH {CLEAN_CTES}
SELECT s.listing_id, s.host_id, s.neighbourhood_name, s.room_type, s.minimum_nights, s.review_scores_rating,
       EXISTS (SELECT 1 FROM listing_snapshot_rows r WHERE TRY_CAST(r.id AS BIGINT) = s.listing_id) AS seen_raw
FROM staged_listings s
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.listing_id = s.listing_id)
"""

NEIGHBOURHOOD_NAME_VARIANTS_SQL = f"""
WITH {CLEAN_CTES},
names AS (
  SELECT neighbourhood_name AS name, count(*) AS rows, CAST(NULL AS INTEGER) AS id FROM clean GROUP BY 1
  UNION ALL
  SELECT neighbourhood_name, 0, neighbourhood_id FROM neighbourhood_dim WHERE neighbourhood_name IS NOT NULL
),
f AS (SELECT upper(trim(nfc_normalize(name))) AS folded_name, name, rows, id FROM names)
SELECT folded_name, list(DISTINCT name ORDER BY name) AS spellings,
       coalesce(list(DISTINCT id ORDER BY id) FILTER (WHERE id IS NOT NULL), []::INTEGER[]) AS dimension_ids,
       CAST(sum(rows) AS BIGINT) AS clean_rows
FROM f GROUP BY folded_name HAVING count(DISTINCT name) >= 2
"""

APPROX_FREQUENT_HOSTS_SQL = f"""
WITH h AS (SELECT host_id FROM listing_snapshot_rows WHERE {present('host_id')}),
c AS (SELECT host_id, count(*) AS n FROM h GROUP BY 1),
t AS (SELECT count(*) AS total FROM h)
SELECT host_id, CAST(n AS BIGINT) AS estimated_rows, CAST(n AS DOUBLE) / total AS share
FROM c, t WHERE n >= 0.01 * total
"""
