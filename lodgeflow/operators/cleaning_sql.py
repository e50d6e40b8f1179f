"""Reference SQL (DuckDB) for the cleaning operators in ``lodgeflow.operators.cleaning``."""

from lodgeflow.operators.sql_parts import ALL_PRESENT, CLEAN_CTES, ROOM_LIST, present, r_div

EXTRACT_LISTINGS_SQL = """
SELECT id, host_id, neighbourhood_cleansed, room_type, minimum_nights, review_scores_rating,
       snapshot_date, source_file, CAST(source_line AS BIGINT) AS source_line
FROM listing_snapshot_rows
"""

CLEAN_LISTINGS_SQL = f"""
WITH {CLEAN_CTES}
SELECT listing_id, host_id, neighbourhood_name, room_type, minimum_nights, review_scores_rating,
       snapshot_date, source_file, source_line
FROM clean
"""

CLEANING_FUNNEL_SQL = f"""
WITH {CLEAN_CTES},
files AS (
  SELECT source_file, any_value(snapshot_date) AS snapshot_date, CAST(count(*) AS BIGINT) AS rows_in,
         CAST(count(*) FILTER (WHERE {ALL_PRESENT}) AS BIGINT) AS after_missing
  FROM listing_snapshot_rows GROUP BY source_file
),
tuples AS (
  SELECT DISTINCT source_file, listing_id, host_id, neighbourhood_name, room_type, minimum_nights, rating_exact
  FROM typed
),
stages AS (
  SELECT source_file, CAST(count(*) AS BIGINT) AS after_duplicates,
         CAST(count(*) FILTER (WHERE room_type IN ({ROOM_LIST})) AS BIGINT) AS after_room_type,
         CAST(count(*) FILTER (WHERE room_type IN ({ROOM_LIST}) AND minimum_nights <> 0
                                AND rating_exact >= 1 AND rating_exact <= 5) AS BIGINT) AS after_ranges
  FROM tuples GROUP BY source_file
)
SELECT f.source_file, f.snapshot_date, f.rows_in, f.after_missing,
       coalesce(s.after_duplicates, 0) AS after_duplicates, coalesce(s.after_room_type, 0) AS after_room_type,
       coalesce(s.after_ranges, 0) AS after_ranges
FROM files f LEFT JOIN stages s USING (source_file)
"""

QUARANTINE_REJECTED_ROWS_SQL = f"""
WITH raw AS (
  SELECT DISTINCT source_file, CAST(source_line AS BIGINT) AS source_line, snapshot_date, id, host_id,
         neighbourhood_cleansed, room_type, minimum_nights, review_scores_rating,
         {ALL_PRESENT} AS present
  FROM listing_snapshot_rows
),
typed AS (
  SELECT *, CAST(id AS BIGINT) AS t_id, CAST(host_id AS BIGINT) AS t_host, CAST(minimum_nights AS INTEGER) AS t_nights,
         CAST(review_scores_rating AS DECIMAL(38,18)) AS t_rating
  FROM raw WHERE present
),
judged AS (
  SELECT *, min(source_line) OVER (PARTITION BY source_file, t_id, t_host, neighbourhood_cleansed, room_type,
                                   t_nights, t_rating) AS first_line
  FROM typed
),
reasons AS (
  SELECT source_file, source_line, snapshot_date, id, host_id, neighbourhood_cleansed, room_type, minimum_nights,
         review_scores_rating,
         CASE WHEN source_line > first_line THEN 'duplicate'
              WHEN room_type NOT IN ({ROOM_LIST}) THEN 'room_type'
              WHEN t_nights = 0 THEN 'zero_nights'
              WHEN t_rating < 1 OR t_rating > 5 THEN 'rating_range' END AS reason
  FROM judged
)
SELECT * FROM reasons WHERE reason IS NOT NULL
UNION ALL
SELECT source_file, source_line, snapshot_date, id, host_id, neighbourhood_cleansed, room_type, minimum_nights,
       review_scores_rating, 'missing_value' AS reason
FROM raw WHERE NOT present
"""

_FIVE_PRESENT = " AND ".join(present(c) for c in ("id", "host_id", "neighbourhood_cleansed", "room_type",
                                                   "minimum_nights"))

IMPUTE_MEAN_RATING_SQL = f"""
WITH typed AS (
  SELECT CAST(id AS BIGINT) AS listing_id, CAST(host_id AS BIGINT) AS host_id,
         neighbourhood_cleansed AS neighbourhood_name, room_type, CAST(minimum_nights AS INTEGER) AS minimum_nights,
         CASE WHEN {present('review_scores_rating')} THEN CAST(review_scores_rating AS DECIMAL(38,18)) END
           AS rating_exact,
         snapshot_date, source_file, CAST(source_line AS BIGINT) AS source_line
  FROM listing_snapshot_rows WHERE {_FIVE_PRESENT}
),
kept AS (
  SELECT listing_id, host_id, neighbourhood_name, room_type, minimum_nights, rating_exact, snapshot_date,
         source_file, min(source_line) AS source_line
  FROM typed
  WHERE room_type IN ({ROOM_LIST}) AND minimum_nights <> 0
    AND (rating_exact IS NULL OR (rating_exact >= 1 AND rating_exact <= 5))
  GROUP BY source_file, snapshot_date, listing_id, host_id, neighbourhood_name, room_type, minimum_nights, rating_exact
),
m AS (
  SELECT source_file, sum(CAST(rating_exact * 1000000000000000000 AS HUGEINT)) AS total_units,
         count(rating_exact) AS rated
  FROM kept GROUP BY source_file
)
SELECT k.listing_id, k.host_id, k.neighbourhood_name, k.room_type, k.minimum_nights,
       CASE WHEN k.rating_exact IS NULL
            THEN CAST({r_div('m.total_units', 'm.rated', 2, 18)} AS DECIMAL(4,2))
            ELSE CAST(k.rating_exact AS DECIMAL(4,2)) END AS review_scores_rating,
       k.rating_exact IS NULL AS imputed, k.snapshot_date, k.source_file, k.source_line
FROM kept k JOIN m USING (source_file)
WHERE k.rating_exact IS NOT NULL OR m.rated > 0
"""

CONFLICTING_LISTING_VERSIONS_SQL = f"""
WITH {CLEAN_CTES},
v AS (
  SELECT source_file, snapshot_date, listing_id,
         count(DISTINCT (host_id, neighbourhood_name, room_type, minimum_nights, review_scores_rating)) AS versions,
         count(*) AS clean_rows, max(source_line) AS winning_line,
         arg_max(minimum_nights, source_line) AS winning_minimum_nights,
         arg_max(review_scores_rating, source_line) AS winning_rating
  FROM clean GROUP BY source_file, snapshot_date, listing_id
)
SELECT source_file, snapshot_date, listing_id, CAST(versions AS BIGINT) AS versions, CAST(clean_rows AS BIGINT) AS clean_rows,
       winning_line, winning_minimum_nights, winning_rating
FROM v WHERE versions > 1
"""

