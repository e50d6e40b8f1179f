"""Reference SQL (DuckDB) for the per-snapshot analyses in ``lodgeflow.operators.history``."""

from lodgeflow.operators.sql_parts import CLEAN_CTES, mean_cents, percent, r_div, weighted

_NAME_METRICS = f"""
WITH {CLEAN_CTES},
g AS (
  SELECT snapshot_date, neighbourhood_name, count(*) AS n, count(DISTINCT host_id) AS h,
         CAST(sum(review_scores_rating) AS DECIMAL(14,2)) AS s
  FROM eff GROUP BY snapshot_date, neighbourhood_name
),
t AS (SELECT *, CAST(sum(n) OVER (PARTITION BY snapshot_date) AS BIGINT) AS total_n FROM g)"""

HOST_CONCENTRATION_BY_SNAPSHOT_SQL = _NAME_METRICS + f"""
SELECT snapshot_date, neighbourhood_name, CAST(n AS BIGINT) AS listing_per_neighbourhood,
       CAST(h AS BIGINT) AS host_per_neighbourhood, {r_div('n', 'h')} AS avg_listing_per_host_per_neighbourhood,
       total_n AS total_listings, {weighted(r_div('n', 'h'), 'n', 'total_n')} AS weighted_avg_listing_per_host_per_neighbourhood
FROM t
"""

WEIGHTED_RATING_BY_SNAPSHOT_SQL = _NAME_METRICS + f"""
SELECT snapshot_date, neighbourhood_name, CAST(n AS BIGINT) AS listing_per_neighbourhood,
       s AS total_review_scores_rating_per_neighbourhood, {mean_cents('s', 'n')} AS avg_review_scores_rating_per_neighbourhood,
       total_n AS total_listings,
       {weighted(mean_cents('s', 'n'), 'n', 'total_n')} AS weighted_avg_review_scores_rating_per_neighbourhood
FROM t
"""

_TOP_BY_SNAPSHOT = _NAME_METRICS + f""",
w AS (
  SELECT snapshot_date, neighbourhood_name,
         {weighted(r_div('n', 'h'), 'n', 'total_n')} AS w1, {weighted(mean_cents('s', 'n'), 'n', 'total_n')} AS w2
  FROM t
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_date
                 ORDER BY w1 DESC NULLS FIRST, w2 DESC NULLS FIRST, neighbourhood_name ASC) AS INTEGER) AS rank
  FROM w
),
top AS (SELECT * FROM ranked WHERE rank <= 10)"""

TOP_NEIGHBOURHOODS_BY_SNAPSHOT_SQL = _TOP_BY_SNAPSHOT + """
SELECT snapshot_date, rank, neighbourhood_name, w1 AS weighted_avg_listing_per_host_per_neighbourhood,
       w2 AS weighted_avg_review_scores_rating_per_neighbourhood
FROM top
"""

STAY_PERIOD_MIX_BY_SNAPSHOT_SQL = _TOP_BY_SNAPSHOT + f""",
cells AS (
  SELECT e.snapshot_date, e.neighbourhood_name, e.room_type,
         CASE WHEN e.minimum_nights < 30 THEN 'short-term' ELSE 'long-term' END AS stay_period, count(*) AS c
  FROM eff e JOIN top USING (snapshot_date, neighbourhood_name)
  GROUP BY ALL
),
tot AS (SELECT *, sum(c) OVER (PARTITION BY snapshot_date, neighbourhood_name, room_type) AS total FROM cells)
SELECT snapshot_date, neighbourhood_name, room_type, stay_period, CAST(c AS BIGINT) AS stay_period_count,
       CAST(total AS BIGINT) AS stay_period_count_per_neighbourhood_and_room_type,
       {percent('c', 'total')} AS stay_period_proportion
FROM tot
"""

SHORT_TERM_SHARE_TREND_SQL = f"""
WITH {CLEAN_CTES},
g AS (
  SELECT snapshot_date, room_type, count(*) AS listings, count(*) FILTER (WHERE minimum_nights < 30) AS short_term
  FROM eff GROUP BY ALL
)
SELECT snapshot_date, room_type, CAST(listings AS BIGINT) AS listings, CAST(short_term AS BIGINT) AS short_term,
       {percent('short_term', 'listings')} AS short_term_proportion
FROM g
"""

_CALENDAR = """
cal AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date,
         lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
  FROM (SELECT DISTINCT snapshot_date FROM listing_snapshot_rows)
)"""

NEIGHBOURHOOD_LISTING_GROWTH_SQL = f"""
WITH {CLEAN_CTES}, {_CALENDAR},
c AS (SELECT snapshot_date, neighbourhood_name, count(*) AS listings FROM eff GROUP BY ALL),
k AS (
  SELECT snapshot_date, neighbourhood_name FROM c
  UNION
  SELECT cal.snapshot_date, c.neighbourhood_name FROM c JOIN cal ON cal.prev_date = c.snapshot_date
)
SELECT k.snapshot_date, k.neighbourhood_name, CAST(coalesce(cur.listings, 0) AS BIGINT) AS listings,
       CAST(CASE WHEN cal.prev_date IS NULL THEN NULL ELSE coalesce(prv.listings, 0) END AS BIGINT) AS previous_listings,
       CAST(CASE WHEN cal.prev_date IS NULL THEN NULL ELSE coalesce(cur.listings, 0) - coalesce(prv.listings, 0) END
            AS BIGINT) AS change
FROM k JOIN cal ON cal.snapshot_date = k.snapshot_date
LEFT JOIN c cur ON cur.snapshot_date = k.snapshot_date AND cur.neighbourhood_name = k.neighbourhood_name
LEFT JOIN c prv ON prv.snapshot_date = cal.prev_date AND prv.neighbourhood_name = k.neighbourhood_name
"""

NEW_AND_DROPPED_LISTINGS_SQL = f"""
WITH {CLEAN_CTES}, {_CALENDAR},
e AS (SELECT listing_id, snapshot_date, neighbourhood_name FROM eff),
st AS (SELECT DISTINCT listing_id FROM staged_listings WHERE listing_id IS NOT NULL),
arr AS (
  SELECT e.snapshot_date, e.neighbourhood_name,
         CASE WHEN NOT EXISTS (SELECT 1 FROM e e2 WHERE e2.listing_id = e.listing_id AND e2.snapshot_date < e.snapshot_date)
                   AND e.listing_id NOT IN (SELECT listing_id FROM st) THEN 1 ELSE 0 END AS new,
         CASE WHEN NOT EXISTS (SELECT 1 FROM e e2 WHERE e2.listing_id = e.listing_id AND e2.snapshot_date = cal.prev_date)
                   AND (EXISTS (SELECT 1 FROM e e2 WHERE e2.listing_id = e.listing_id AND e2.snapshot_date < e.snapshot_date)
                        OR e.listing_id IN (SELECT listing_id FROM st)) THEN 1 ELSE 0 END AS ret
  FROM e JOIN cal USING (snapshot_date) WHERE cal.prev_date IS NOT NULL
),
dro AS (
  SELECT cal.next_date AS snapshot_date, e.neighbourhood_name
  FROM e JOIN cal USING (snapshot_date)
  WHERE cal.next_date IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM e e2 WHERE e2.listing_id = e.listing_id AND e2.snapshot_date = cal.next_date)
),
u AS (
  SELECT snapshot_date, neighbourhood_name, new, ret, 0 AS dropped FROM arr
  UNION ALL
  SELECT snapshot_date, neighbourhood_name, 0, 0, 1 FROM dro
)
SELECT snapshot_date, neighbourhood_name, CAST(sum(new) AS BIGINT) AS new_listings,
       CAST(sum(ret) AS BIGINT) AS returning_listings, CAST(sum(dropped) AS BIGINT) AS dropped_listings
FROM u GROUP BY ALL HAVING sum(new) + sum(ret) + sum(dropped) > 0
"""

_DIFF_COLUMNS = ("host_id", "minimum_nights", "neighbourhood_name", "review_scores_rating", "room_type")
_DIFFERS = " OR ".join(f"cur.{c} IS DISTINCT FROM prv.{c}" for c in _DIFF_COLUMNS)
_CHANGED_LIST = ", ".join(f"CASE WHEN cur.{c} IS DISTINCT FROM prv.{c} THEN '{c}' END" for c in _DIFF_COLUMNS)

SNAPSHOT_DIFF_SQL = f"""
WITH {CLEAN_CTES},
dd AS (SELECT max(snapshot_date) AS d FROM eff),
pp AS (SELECT max(snapshot_date) AS p FROM eff WHERE snapshot_date < (SELECT d FROM dd)),
cur AS (SELECT * FROM eff WHERE snapshot_date = (SELECT d FROM dd)),
prv AS (SELECT * FROM eff WHERE snapshot_date = (SELECT p FROM pp))
SELECT coalesce(cur.listing_id, prv.listing_id) AS listing_id,
       CASE WHEN prv.listing_id IS NULL THEN 'inserted' WHEN cur.listing_id IS NULL THEN 'removed'
            WHEN {_DIFFERS} THEN 'updated' ELSE 'unchanged' END AS change,
       CASE WHEN prv.listing_id IS NOT NULL AND cur.listing_id IS NOT NULL
            THEN list_filter([{_CHANGED_LIST}], lambda x: x IS NOT NULL) ELSE []::VARCHAR[] END AS changed_columns
FROM cur FULL OUTER JOIN prv ON cur.listing_id = prv.listing_id
"""

_HANDS = f"""
WITH {CLEAN_CTES},
w AS (
  SELECT listing_id, snapshot_date, host_id,
         lag(host_id) OVER (PARTITION BY listing_id ORDER BY snapshot_date) AS lh,
         row_number() OVER (PARTITION BY listing_id ORDER BY snapshot_date) AS rn
  FROM eff
),
hands AS (
  SELECT w.listing_id, w.snapshot_date, CASE WHEN w.rn = 1 THEN st.host_id ELSE w.lh END AS previous_host_id, w.host_id
  FROM w LEFT JOIN staged_listings st ON st.listing_id = w.listing_id
),
changes AS (SELECT * FROM hands WHERE previous_host_id IS NOT NULL AND previous_host_id <> host_id)"""

LISTINGS_CHANGED_HANDS_SQL = _HANDS + """
SELECT listing_id, snapshot_date, previous_host_id, host_id FROM changes
"""

HOST_HANDOVER_CHAINS_SQL = "WITH RECURSIVE " + _HANDS[len("\nWITH "):] + """,
edges AS (
  SELECT previous_host_id AS a, host_id AS b FROM changes
  UNION SELECT host_id AS a, previous_host_id AS b FROM changes
),
reach(v, r) AS (
  SELECT a, a FROM edges
  UNION
  SELECT reach.v, edges.b FROM reach JOIN edges ON edges.a = reach.r
),
comp AS (SELECT v AS host_id, min(r) AS component_id FROM reach GROUP BY v),
sizes AS (SELECT component_id, count(*) AS component_size FROM comp GROUP BY 1),
lst AS (
  SELECT comp.component_id, count(DISTINCT changes.listing_id) AS component_listings
  FROM changes JOIN comp ON comp.host_id = changes.host_id GROUP BY 1
)
SELECT comp.host_id, comp.component_id, CAST(sizes.component_size AS BIGINT) AS component_size,
       CAST(lst.component_listings AS BIGINT) AS component_listings
FROM comp JOIN sizes USING (component_id) JOIN lst USING (component_id)
"""

_VALS = ("host_id", "neighbourhood_name", "room_type", "minimum_nights", "review_scores_rating")
_VAL_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _VALS)

LISTING_VERSION_HISTORY_SQL = f"""
WITH {CLEAN_CTES},
m AS (
  SELECT *, (row_number() OVER w = 1) OR {_VAL_CHANGED} AS starts
  FROM eff WINDOW w AS (PARTITION BY listing_id ORDER BY snapshot_date)
),
s AS (SELECT * FROM m WHERE starts)
SELECT listing_id, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY listing_id ORDER BY snapshot_date) AS valid_to,
       host_id, neighbourhood_name, room_type, minimum_nights, review_scores_rating
FROM s
"""

STAY_PERIOD_CONVERSIONS_SQL = f"""
WITH {CLEAN_CTES},
seen AS (
  SELECT e.*, e.minimum_nights < 30 AS short,
         (SELECT max_by(o.minimum_nights, o.snapshot_date) FROM eff o
          WHERE o.listing_id = e.listing_id AND o.snapshot_date < e.snapshot_date) < 30 AS was_short
  FROM eff e
)
SELECT snapshot_date, neighbourhood_name, room_type, count(*) AS listings,
       count(*) FILTER (short AND NOT was_short) AS to_short_term,
       count(*) FILTER (NOT short AND was_short) AS to_long_term
FROM seen GROUP BY ALL
"""
