"""Reference SQL (DuckDB) for one load of the earliest snapshot, with keyed tokens (secret 'listings-test-secret').

Report values depend on host tokens only through equality (one distinct token
per host), so the weekly run's reports with random tokens equal these.
"""

from lodgeflow.operators.sql_parts import CLEAN_CTES, mean_cents, percent, r_div, weighted

_LOAD_CTES = f"""
WITH {CLEAN_CTES},
batch AS (SELECT * FROM clean WHERE snapshot_date = (SELECT min(snapshot_date) FROM listing_snapshot_rows)),
latest AS (
  SELECT listing_id, host_id, neighbourhood_name, room_type, minimum_nights, review_scores_rating FROM batch
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY source_line DESC, source_file DESC) = 1
),
staged AS (
  SELECT listing_id, host_id, neighbourhood_name, room_type, minimum_nights, review_scores_rating
  FROM staged_listings WHERE listing_id NOT IN (SELECT listing_id FROM latest)
  UNION ALL SELECT * FROM latest
),
newnames AS (
  SELECT DISTINCT neighbourhood_name FROM staged
  WHERE neighbourhood_name IS NOT NULL
    AND neighbourhood_name NOT IN (SELECT neighbourhood_name FROM neighbourhood_dim WHERE neighbourhood_name IS NOT NULL)
),
dim AS (
  SELECT neighbourhood_id, neighbourhood_name FROM neighbourhood_dim
  UNION ALL
  SELECT CAST((SELECT coalesce(max(neighbourhood_id), 0) FROM neighbourhood_dim)
              + row_number() OVER (ORDER BY neighbourhood_name) AS INTEGER), neighbourhood_name
  FROM newnames
),
hosts AS (SELECT host_id FROM real_hosts UNION SELECT host_id FROM staged WHERE host_id IS NOT NULL),
tokens AS (
  SELECT pseudo_host_id, host_id FROM host_tokens
  UNION ALL
  SELECT substr(sha256('listings-test-secret:' || CAST(host_id AS VARCHAR)), 1, 32), host_id
  FROM hosts WHERE host_id NOT IN (SELECT host_id FROM host_tokens WHERE host_id IS NOT NULL)
),
fact AS (
  SELECT s.listing_id, coalesce(f.pseudo_host_id, t.pseudo_host_id) AS pseudo_host_id, dm.neighbourhood_id,
         s.room_type, s.minimum_nights, s.review_scores_rating
  FROM staged s
  JOIN dim dm ON dm.neighbourhood_name = s.neighbourhood_name
  JOIN tokens t ON t.host_id = s.host_id
  LEFT JOIN listing_facts f ON f.listing_id = s.listing_id
  UNION ALL
  SELECT listing_id, pseudo_host_id, neighbourhood_id, room_type, minimum_nights, review_scores_rating
  FROM listing_facts WHERE listing_id NOT IN (
    SELECT s.listing_id FROM staged s JOIN dim dm ON dm.neighbourhood_name = s.neighbourhood_name
    JOIN tokens t ON t.host_id = s.host_id)
)"""

NORMALISE_EARLIEST_KEYED_SQL = _LOAD_CTES + """
SELECT * FROM fact
"""

WEEKLY_LOAD_AND_REPORTS_SQL = _LOAD_CTES + f""",
g AS (
  SELECT neighbourhood_id, count(listing_id) AS n, count(DISTINCT pseudo_host_id) AS h,
         CAST(sum(review_scores_rating) AS DECIMAL(14,2)) AS s
  FROM fact GROUP BY neighbourhood_id
),
gt AS (SELECT *, CAST(sum(n) OVER () AS BIGINT) AS total_n FROM g),
w AS (
  SELECT neighbourhood_id, {weighted(r_div('n', 'h'), 'n', 'total_n')} AS w1,
         {weighted(mean_cents('s', 'n'), 'n', 'total_n')} AS w2
  FROM gt
),
top AS (
  SELECT w.neighbourhood_id FROM w JOIN dim d ON d.neighbourhood_id = w.neighbourhood_id
  ORDER BY w.w1 DESC NULLS FIRST, w.w2 DESC NULLS FIRST, w.neighbourhood_id ASC LIMIT 10
),
cells AS (
  SELECT neighbourhood_id, room_type,
         CASE WHEN minimum_nights < 30 THEN 'short-term' ELSE 'long-term' END AS stay_period, count(*) AS c
  FROM fact WHERE neighbourhood_id IN (SELECT neighbourhood_id FROM top)
  GROUP BY ALL
),
tot AS (SELECT *, sum(c) OVER (PARTITION BY neighbourhood_id, room_type) AS total FROM cells)
SELECT d.neighbourhood_name, tot.neighbourhood_id, tot.room_type, tot.stay_period,
       CAST(tot.c AS BIGINT) AS stay_period_count,
       CAST(tot.total AS BIGINT) AS stay_period_count_per_neighbourhood_and_room_type,
       {percent('tot.c', 'tot.total')} AS stay_period_proportion
FROM tot LEFT JOIN dim d ON d.neighbourhood_id = tot.neighbourhood_id
"""


# The state after loading every snapshot in date order, in closed form: each listing keeps its latest
# effective row (stored values if it never appears); a new name's id follows the stored maximum, by the
# first snapshot that stages it and then code point; a listing first staged by a load keeps the keyed
# token of its host at that snapshot, a stored listing its stored token.
REPLAY_KEYED_SQL = f"""
WITH {CLEAN_CTES},
last AS (
  SELECT * FROM eff QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY snapshot_date DESC) = 1
),
first AS (
  SELECT listing_id, host_id AS first_host FROM eff
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY snapshot_date ASC) = 1
),
staged AS (
  SELECT listing_id, host_id, neighbourhood_name, room_type, minimum_nights, review_scores_rating
  FROM staged_listings WHERE listing_id NOT IN (SELECT listing_id FROM last)
  UNION ALL
  SELECT listing_id, host_id, neighbourhood_name, room_type, minimum_nights, review_scores_rating FROM last
),
name_first AS (
  SELECT neighbourhood_name, min(d) AS first_date FROM (
    SELECT neighbourhood_name, snapshot_date AS d FROM eff
    UNION ALL
    SELECT neighbourhood_name, (SELECT min(snapshot_date) FROM listing_snapshot_rows) FROM staged_listings
  )
  WHERE neighbourhood_name IS NOT NULL
    AND neighbourhood_name NOT IN (SELECT neighbourhood_name FROM neighbourhood_dim WHERE neighbourhood_name IS NOT NULL)
  GROUP BY neighbourhood_name
),
dim AS (
  SELECT neighbourhood_id, neighbourhood_name FROM neighbourhood_dim
  UNION ALL
  SELECT CAST((SELECT coalesce(max(neighbourhood_id), 0) FROM neighbourhood_dim)
              + row_number() OVER (ORDER BY first_date, neighbourhood_name) AS INTEGER), neighbourhood_name
  FROM name_first
)
SELECT s.listing_id,
       coalesce(f.pseudo_host_id, t.pseudo_host_id,
                substr(sha256('listings-test-secret:' || CAST(fi.first_host AS VARCHAR)), 1, 32)) AS pseudo_host_id,
       dm.neighbourhood_id, s.room_type, s.minimum_nights, s.review_scores_rating
FROM staged s
JOIN dim dm ON dm.neighbourhood_name = s.neighbourhood_name
LEFT JOIN listing_facts f ON f.listing_id = s.listing_id
LEFT JOIN first fi ON fi.listing_id = s.listing_id
LEFT JOIN host_tokens t ON t.host_id = fi.first_host
"""


# The top-ten report after each load: the closed form above, taken up to each snapshot date. Reports see
# tokens only through equality, so any one-to-one stand-in for a new host's token gives the same ranking.
TOP_NEIGHBOURHOODS_AFTER_EACH_LOAD_SQL = f"""
WITH {CLEAN_CTES},
dates AS (SELECT DISTINCT snapshot_date AS d FROM listing_snapshot_rows),
upto AS (SELECT dates.d, eff.* FROM dates JOIN eff ON eff.snapshot_date <= dates.d),
last AS (
  SELECT * FROM upto QUALIFY row_number() OVER (PARTITION BY d, listing_id ORDER BY snapshot_date DESC) = 1
),
first AS (
  SELECT d, listing_id, host_id AS first_host FROM upto
  QUALIFY row_number() OVER (PARTITION BY d, listing_id ORDER BY snapshot_date ASC) = 1
),
staged AS (
  SELECT dates.d, s.listing_id, s.neighbourhood_name, s.review_scores_rating
  FROM dates, staged_listings s
  WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.d = dates.d AND l.listing_id = s.listing_id)
  UNION ALL
  SELECT d, listing_id, neighbourhood_name, review_scores_rating FROM last
),
name_first AS (
  SELECT neighbourhood_name, min(x) AS first_date FROM (
    SELECT neighbourhood_name, snapshot_date AS x FROM eff
    UNION ALL
    SELECT neighbourhood_name, (SELECT min(snapshot_date) FROM listing_snapshot_rows) FROM staged_listings
  )
  WHERE neighbourhood_name IS NOT NULL
    AND neighbourhood_name NOT IN (SELECT neighbourhood_name FROM neighbourhood_dim WHERE neighbourhood_name IS NOT NULL)
  GROUP BY neighbourhood_name
),
dim AS (
  SELECT neighbourhood_id, neighbourhood_name FROM neighbourhood_dim
  UNION ALL
  SELECT CAST((SELECT coalesce(max(neighbourhood_id), 0) FROM neighbourhood_dim)
              + row_number() OVER (ORDER BY first_date, neighbourhood_name) AS INTEGER), neighbourhood_name
  FROM name_first
),
fact AS (
  SELECT s.d, s.listing_id, dm.neighbourhood_id, s.review_scores_rating,
         coalesce(f.pseudo_host_id, t.pseudo_host_id, 'new-host:' || CAST(fi.first_host AS VARCHAR)) AS token
  FROM staged s
  JOIN dim dm ON dm.neighbourhood_name = s.neighbourhood_name
  LEFT JOIN listing_facts f ON f.listing_id = s.listing_id
  LEFT JOIN first fi ON fi.d = s.d AND fi.listing_id = s.listing_id
  LEFT JOIN host_tokens t ON t.host_id = fi.first_host
),
g AS (
  SELECT d, neighbourhood_id, count(listing_id) AS n, count(DISTINCT token) AS h,
         CAST(sum(review_scores_rating) AS DECIMAL(14,2)) AS s
  FROM fact GROUP BY d, neighbourhood_id
),
gt AS (SELECT *, CAST(sum(n) OVER (PARTITION BY d) AS BIGINT) AS total_n FROM g),
w AS (
  SELECT d, neighbourhood_id, {weighted(r_div('n', 'h'), 'n', 'total_n')} AS w1,
         {weighted(mean_cents('s', 'n'), 'n', 'total_n')} AS w2
  FROM gt
),
ranked AS (
  SELECT w.d, dm.neighbourhood_name, w.neighbourhood_id, w.w1, w.w2,
         row_number() OVER (PARTITION BY w.d ORDER BY w.w1 DESC NULLS FIRST, w.w2 DESC NULLS FIRST,
                            w.neighbourhood_id ASC) AS rank
  FROM w JOIN dim dm ON dm.neighbourhood_id = w.neighbourhood_id
)
SELECT d AS snapshot_date, CAST(rank AS INTEGER) AS rank, neighbourhood_name, neighbourhood_id,
       w1 AS weighted_avg_listing_per_host_per_neighbourhood, w2 AS weighted_avg_review_scores_rating_per_neighbourhood
FROM ranked WHERE rank <= 10
"""
