"""Reference SQL for prices, licences, superhosts and host churn."""

from lodgeflow.operators.sql_parts import CLEAN_CTES, MISSING_LIST, percent, r_div

_ROWS = f"""
WITH {CLEAN_CTES},
raw AS (
  SELECT source_file, source_line, any_value(price) AS price, any_value(license) AS license,
         any_value(host_is_superhost) AS host_is_superhost
  FROM listing_snapshot_rows GROUP BY ALL
),
best AS (
  SELECT * FROM clean
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, listing_id ORDER BY source_line DESC, source_file DESC) = 1
),
own AS (SELECT best.*, price, license, host_is_superhost FROM best JOIN raw USING (source_file, source_line))"""

PRICE_BY_ROOM_TYPE_BY_SNAPSHOT_SQL = _ROWS + f""",
priced AS (
  SELECT snapshot_date, room_type,
         CASE WHEN regexp_full_match(price, '[$]([0-9]+|[0-9]{{1,3}}(,[0-9]{{3}})+)([.][0-9]{{2}})?')
              THEN CAST(CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(20,2)) * 100 AS BIGINT) END AS cents
  FROM own
),
lists AS (
  SELECT snapshot_date, room_type, count(*) AS listings, count(cents) AS n, CAST(sum(cents) AS BIGINT) AS total,
         list(cents ORDER BY cents) FILTER (cents IS NOT NULL) AS c
  FROM priced GROUP BY ALL
)
SELECT snapshot_date, room_type, listings, n AS priced_listings,
       {r_div('total', 'n', 5, 2)} AS mean_price,
       {r_div('(c[(n + 1) // 2] + c[n // 2 + 1])', '2', 5, 2)} AS median_price
FROM lists
"""

LICENSE_COVERAGE_SQL = _ROWS + f""",
last AS (
  SELECT *, coalesce(license NOT IN ({MISSING_LIST}) AND regexp_matches(license, '[^\\s]'), false) AS licensed
  FROM own QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY snapshot_date DESC) = 1
)
SELECT neighbourhood_name, count(*) AS listings, count_if(licensed)::BIGINT AS licensed_listings,
       {percent('count_if(licensed)', 'count(*)')} AS licensed_share
FROM last GROUP BY neighbourhood_name
"""

SUPERHOST_SHARE_SQL = _ROWS + f"""
SELECT snapshot_date, neighbourhood_name, count(*) AS listings,
       count_if(coalesce(host_is_superhost = 't', false))::BIGINT AS superhost_listings,
       {percent("count_if(coalesce(host_is_superhost = 't', false))", 'count(*)')} AS superhost_share
FROM own GROUP BY ALL
"""

HOST_CHURN_BY_NEIGHBOURHOOD_SQL = f"""
WITH {CLEAN_CTES},
seen AS (
  SELECT e.*, (SELECT max_by(o.host_id, o.snapshot_date) FROM eff o
               WHERE o.listing_id = e.listing_id AND o.snapshot_date < e.snapshot_date) AS earlier
  FROM eff e
)
SELECT seen.snapshot_date, seen.neighbourhood_name, count(*) AS listings,
       count_if(coalesce(coalesce(earlier, s.host_id) <> seen.host_id, false))::BIGINT AS changed_host,
       count_if(earlier IS NULL AND s.listing_id IS NULL)::BIGINT AS new_listings
FROM seen LEFT JOIN staged_listings s ON s.listing_id = seen.listing_id
GROUP BY ALL
"""
