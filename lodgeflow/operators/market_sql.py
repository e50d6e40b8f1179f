"""Reference SQL for posing long-term listings and clusters of short-term homes."""

from lodgeflow.operators.sql_parts import CLEAN_CTES

_BEST = f"""
WITH {CLEAN_CTES},
raw AS (
  SELECT source_file, source_line, any_value(number_of_reviews) AS reviews, any_value(latitude) AS latitude,
         any_value(longitude) AS longitude
  FROM listing_snapshot_rows GROUP BY ALL
),
best AS (
  SELECT * FROM clean JOIN raw USING (source_file, source_line)
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, listing_id ORDER BY source_line DESC, source_file DESC) = 1
)"""

DISGUISED_SHORT_TERM_LISTINGS_SQL = _BEST + """,
counted AS (
  SELECT *, CASE WHEN regexp_full_match(reviews, '[0-9]{1,9}') THEN CAST(reviews AS BIGINT) END AS n
  FROM best b
  WHERE NOT EXISTS (SELECT 1 FROM best s WHERE s.listing_id = b.listing_id AND s.snapshot_date >= b.snapshot_date
                    AND s.minimum_nights < 30)
),
runs AS (
  SELECT listing_id, arg_max(neighbourhood_name, snapshot_date) AS neighbourhood_name,
         min(snapshot_date) AS long_term_since, min(minimum_nights) AS minimum_nights,
         greatest(coalesce(arg_max(n, snapshot_date) FILTER (n IS NOT NULL)
                           - arg_min(n, snapshot_date) FILTER (n IS NOT NULL), 0), 0) AS reviews_gained,
         coalesce(max(snapshot_date) FILTER (n IS NOT NULL) - min(snapshot_date) FILTER (n IS NOT NULL), 0) AS days
  FROM counted GROUP BY listing_id
)
SELECT listing_id, neighbourhood_name, long_term_since, minimum_nights, CAST(reviews_gained AS BIGINT) AS reviews_gained,
       CAST(1 + days // minimum_nights AS BIGINT) AS possible_stays, reviews_gained > 1 + days // minimum_nights AS disguised
FROM runs
"""

SHORT_TERM_HOMES_NEARBY_SQL = _BEST + r""",
placed AS (
  SELECT listing_id, neighbourhood_name, room_type = 'Entire home/apt' AND minimum_nights < 30 AS home,
         CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(latitude AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(longitude AS DOUBLE) END AS lon
  FROM best WHERE snapshot_date = (SELECT max(snapshot_date) FROM listing_snapshot_rows)
),
valid AS (SELECT *, coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false) AS has_place FROM placed),
near AS (
  SELECT l.listing_id, count(*) AS n, count_if(h.neighbourhood_name <> l.neighbourhood_name) AS across
  FROM valid l JOIN valid h ON l.has_place AND h.has_place AND h.home AND h.listing_id <> l.listing_id
   AND abs(h.lat - l.lat) < 0.01
   AND 2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(h.lat - l.lat) / 2), 2)
       + cos(radians(l.lat)) * cos(radians(h.lat)) * pow(sin(radians(h.lon - l.lon) / 2), 2)))) <= 200
  GROUP BY l.listing_id
)
SELECT listing_id, neighbourhood_name, CASE WHEN has_place THEN CAST(coalesce(n, 0) AS BIGINT) END AS homes_nearby,
       CASE WHEN has_place THEN CAST(coalesce(across, 0) AS BIGINT) END AS homes_across_border
FROM valid LEFT JOIN near USING (listing_id)
"""
