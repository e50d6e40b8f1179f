"""Reference SQL (DuckDB) for the fact-table reports in ``lodgeflow.operators.reports``."""

from lodgeflow.operators.sql_parts import mean_cents, percent, r_div, weighted

_GROUPS = """
  SELECT neighbourhood_id, count(listing_id) AS n, count(DISTINCT pseudo_host_id) AS h,
         CAST(sum(review_scores_rating) AS DECIMAL(14,2)) AS s
  FROM listing_facts GROUP BY neighbourhood_id"""

HOST_CONCENTRATION_SQL = f"""
WITH g AS ({_GROUPS}),
t AS (SELECT *, CAST(sum(n) OVER () AS BIGINT) AS total_n, {r_div('n', 'h')} AS avg FROM g)
SELECT neighbourhood_id, CAST(n AS BIGINT) AS listing_per_neighbourhood, CAST(h AS BIGINT) AS host_per_neighbourhood,
       avg AS avg_listing_per_host_per_neighbourhood, total_n AS total_listings,
       {weighted('avg', 'n', 'total_n')} AS weighted_avg_listing_per_host_per_neighbourhood
FROM t
"""

WEIGHTED_RATING_SQL = f"""
WITH g AS ({_GROUPS}),
t AS (SELECT *, CAST(sum(n) OVER () AS BIGINT) AS total_n, {mean_cents('s', 'n')} AS avg FROM g)
SELECT neighbourhood_id, CAST(n AS BIGINT) AS listing_per_neighbourhood,
       s AS total_review_scores_rating_per_neighbourhood,
       avg AS avg_review_scores_rating_per_neighbourhood, total_n AS total_listings,
       {weighted('avg', 'n', 'total_n')} AS weighted_avg_review_scores_rating_per_neighbourhood
FROM t
ORDER BY avg DESC NULLS FIRST, neighbourhood_id ASC
"""

TOP_CTES = f"""
WITH g AS ({_GROUPS}),
t AS (SELECT *, CAST(sum(n) OVER () AS BIGINT) AS total_n FROM g),
w AS (SELECT neighbourhood_id,
             {weighted(r_div('n', 'h'), 'n', 'total_n')} AS w1,
             {weighted(mean_cents('s', 'n'), 'n', 'total_n')} AS w2
      FROM t),
top AS (
  SELECT d.neighbourhood_name, w.neighbourhood_id, w.w1, w.w2
  FROM w JOIN neighbourhood_dim d ON d.neighbourhood_id = w.neighbourhood_id
  ORDER BY w.w1 DESC NULLS FIRST, w.w2 DESC NULLS FIRST, w.neighbourhood_id ASC
  LIMIT 10
)"""

TOP_NEIGHBOURHOODS_SQL = TOP_CTES + """
SELECT neighbourhood_name, neighbourhood_id, w1 AS weighted_avg_listing_per_host_per_neighbourhood,
       w2 AS weighted_avg_review_scores_rating_per_neighbourhood
FROM top ORDER BY w1 DESC NULLS FIRST, w2 DESC NULLS FIRST, neighbourhood_id ASC
"""

STAY_PERIOD_MIX_SQL = TOP_CTES + f""",
cells AS (
  SELECT neighbourhood_id, room_type,
         CASE WHEN minimum_nights < 30 THEN 'short-term' ELSE 'long-term' END AS stay_period,
         count(*) AS c
  FROM listing_facts WHERE neighbourhood_id IN (SELECT neighbourhood_id FROM top)
  GROUP BY ALL
),
tot AS (SELECT *, sum(c) OVER (PARTITION BY neighbourhood_id, room_type) AS total FROM cells)
SELECT d.neighbourhood_name, tot.neighbourhood_id, tot.room_type, tot.stay_period,
       CAST(tot.c AS BIGINT) AS stay_period_count,
       CAST(tot.total AS BIGINT) AS stay_period_count_per_neighbourhood_and_room_type,
       {percent('tot.c', 'tot.total')} AS stay_period_proportion
FROM tot LEFT JOIN neighbourhood_dim d ON d.neighbourhood_id = tot.neighbourhood_id
"""

CITY_STAY_PERIOD_MIX_SQL = f"""
WITH cells AS (
  SELECT room_type, CASE WHEN minimum_nights < 30 THEN 'short-term' ELSE 'long-term' END AS stay_period,
         count(*) AS c
  FROM listing_facts GROUP BY ALL
),
tot AS (SELECT *, sum(c) OVER (PARTITION BY room_type) AS total FROM cells)
SELECT room_type, stay_period, CAST(c AS BIGINT) AS stay_period_count, CAST(total AS BIGINT) AS room_type_total,
       {percent('c', 'total')} AS stay_period_proportion
FROM tot
"""

ROOM_TYPE_MIX_SQL = f"""
WITH cells AS (SELECT neighbourhood_id, room_type, count(*) AS c FROM listing_facts GROUP BY ALL),
tot AS (SELECT *, sum(c) OVER (PARTITION BY neighbourhood_id) AS total FROM cells)
SELECT d.neighbourhood_name, tot.neighbourhood_id, tot.room_type, CAST(tot.c AS BIGINT) AS listing_count,
       CAST(tot.total AS BIGINT) AS neighbourhood_total, {percent('tot.c', 'tot.total')} AS room_type_share
FROM tot LEFT JOIN neighbourhood_dim d ON d.neighbourhood_id = tot.neighbourhood_id
"""

RATING_BY_ROOM_TYPE_SQL = f"""
WITH g AS (
  SELECT room_type, count(listing_id) AS n, CAST(sum(review_scores_rating) AS DECIMAL(14,2)) AS s
  FROM listing_facts GROUP BY room_type
),
t AS (SELECT *, CAST(sum(n) OVER () AS BIGINT) AS total_n, {mean_cents('s', 'n')} AS avg FROM g)
SELECT room_type, CAST(n AS BIGINT) AS listing_count, s AS rating_sum, avg AS avg_rating,
       total_n AS total_listings, {weighted('avg', 'n', 'total_n')} AS weighted_avg_rating
FROM t
"""

HOST_PORTFOLIO_SQL = """
SELECT pseudo_host_id, CAST(count(*) AS BIGINT) AS listing_count,
       CAST(count(DISTINCT neighbourhood_id) AS BIGINT) AS neighbourhood_count,
       CAST(count(*) FILTER (WHERE room_type = 'Entire home/apt') AS BIGINT) AS entire_home_count,
       CAST(count(*) FILTER (WHERE minimum_nights < 30) AS BIGINT) AS short_term_count
FROM listing_facts GROUP BY pseudo_host_id
"""

TOP_HOSTS_SQL = """
WITH p AS (
  SELECT pseudo_host_id, CAST(count(*) AS BIGINT) AS listing_count,
         CAST(count(DISTINCT neighbourhood_id) AS BIGINT) AS neighbourhood_count
  FROM listing_facts GROUP BY pseudo_host_id
)
SELECT CAST(row_number() OVER (ORDER BY listing_count DESC, neighbourhood_count DESC, pseudo_host_id ASC) AS INTEGER)
         AS rank,
       pseudo_host_id, listing_count, neighbourhood_count
FROM p
ORDER BY rank
LIMIT 10
"""

MULTI_NEIGHBOURHOOD_HOSTS_SQL = """
WITH p AS (
  SELECT pseudo_host_id, CAST(count(DISTINCT neighbourhood_id) AS BIGINT) AS neighbourhood_count,
         CAST(count(*) AS BIGINT) AS listing_count
  FROM listing_facts GROUP BY pseudo_host_id
),
names AS (
  SELECT DISTINCT f.pseudo_host_id, f.neighbourhood_id, d.neighbourhood_name
  FROM listing_facts f JOIN neighbourhood_dim d ON d.neighbourhood_id = f.neighbourhood_id
  WHERE d.neighbourhood_name IS NOT NULL
),
agg AS (
  SELECT pseudo_host_id, list(neighbourhood_name ORDER BY neighbourhood_name) AS neighbourhood_names
  FROM names GROUP BY pseudo_host_id
)
SELECT p.pseudo_host_id, p.neighbourhood_count, p.listing_count,
       coalesce(agg.neighbourhood_names, []::VARCHAR[]) AS neighbourhood_names,
       p.neighbourhood_count - 1 AS extra_host_counts
FROM p LEFT JOIN agg ON agg.pseudo_host_id IS NOT DISTINCT FROM p.pseudo_host_id
WHERE p.neighbourhood_count >= 2
"""

COMMERCIAL_HOST_SHARE_SQL = f"""
WITH hc AS (SELECT pseudo_host_id, count(*) AS c FROM listing_facts WHERE pseudo_host_id IS NOT NULL GROUP BY 1),
f AS (
  SELECT f.neighbourhood_id, f.minimum_nights, coalesce(hc.c >= 2, false) AS multi
  FROM listing_facts f LEFT JOIN hc ON hc.pseudo_host_id = f.pseudo_host_id
),
g AS (
  SELECT neighbourhood_id, CAST(count(*) AS BIGINT) AS listings,
         CAST(count(*) FILTER (WHERE multi) AS BIGINT) AS multi_listing,
         CAST(count(*) FILTER (WHERE multi AND minimum_nights < 30) AS BIGINT) AS short_term_multi_listing
  FROM f GROUP BY neighbourhood_id
)
SELECT d.neighbourhood_name, g.neighbourhood_id, g.listings, g.multi_listing,
       {percent('g.multi_listing', 'g.listings')} AS multi_listing_share, g.short_term_multi_listing
FROM g LEFT JOIN neighbourhood_dim d ON d.neighbourhood_id = g.neighbourhood_id
"""
