"""Reference SQL for the re-identification audit and the erasure of departed hosts."""

HOST_REIDENTIFICATION_AUDIT_SQL = """
WITH links AS (
  SELECT DISTINCT TRY_CAST(id AS BIGINT) AS listing_id, TRY_CAST(host_id AS BIGINT) AS host
  FROM listing_snapshot_rows WHERE TRY_CAST(id AS BIGINT) IS NOT NULL AND TRY_CAST(host_id AS BIGINT) IS NOT NULL
),
votes AS (
  SELECT pseudo_host_id, host, count(*) AS n FROM listing_facts JOIN links USING (listing_id) GROUP BY ALL
),
firsts AS (
  SELECT pseudo_host_id, host FROM votes v
  WHERE NOT EXISTS (SELECT 1 FROM votes o WHERE o.pseudo_host_id = v.pseudo_host_id AND o.host <> v.host AND o.n >= v.n)
)
SELECT f.pseudo_host_id, count(*) AS listings,
       count(*) FILTER (f.listing_id IN (SELECT listing_id FROM links)) AS linked_listings,
       (SELECT count(*) FROM votes v WHERE v.pseudo_host_id = f.pseudo_host_id) AS candidate_hosts,
       EXISTS (SELECT 1 FROM firsts g JOIN host_tokens t ON t.pseudo_host_id = g.pseudo_host_id AND t.host_id = g.host
               WHERE g.pseudo_host_id = f.pseudo_host_id) AS exposed
FROM listing_facts f GROUP BY f.pseudo_host_id
"""

ERASE_DEPARTED_HOSTS_SQL = """
SELECT pseudo_host_id, host_id FROM host_tokens t
WHERE host_id IS NULL
   OR host_id NOT IN (SELECT host_id FROM real_hosts WHERE host_id IS NOT NULL)
   OR EXISTS (SELECT 1 FROM listing_snapshot_rows r WHERE TRY_CAST(r.host_id AS BIGINT) = t.host_id)
"""

ANONYMOUS_LISTING_RELEASE_SQL = """
WITH one AS (
  SELECT neighbourhood_id, room_type, CASE WHEN minimum_nights < 30 THEN 'short-term' ELSE 'long-term' END AS stay_period,
         CAST(floor(review_scores_rating) AS INTEGER) AS rating_band, pseudo_host_id, listing_id
  FROM listing_facts
),
sized1 AS (SELECT *, (SELECT count(DISTINCT pseudo_host_id) FROM one o WHERE o.neighbourhood_id IS NOT DISTINCT FROM a.neighbourhood_id
  AND o.room_type IS NOT DISTINCT FROM a.room_type AND o.stay_period = a.stay_period
  AND o.rating_band IS NOT DISTINCT FROM a.rating_band) AS hosts FROM one a),
two AS (SELECT * EXCLUDE (hosts) FROM sized1 WHERE hosts < 5),
sized2 AS (SELECT *, (SELECT count(DISTINCT pseudo_host_id) FROM two o WHERE o.neighbourhood_id IS NOT DISTINCT FROM a.neighbourhood_id
  AND o.room_type IS NOT DISTINCT FROM a.room_type AND o.stay_period = a.stay_period) AS hosts FROM two a),
three AS (SELECT * EXCLUDE (hosts) FROM sized2 WHERE hosts < 5),
released AS (
  SELECT 1 AS detail, neighbourhood_id, room_type, stay_period, rating_band, count(*) AS listings, any_value(hosts) AS hosts
  FROM sized1 WHERE hosts >= 5 GROUP BY ALL
  UNION ALL
  SELECT 2, neighbourhood_id, room_type, stay_period, NULL, count(*), any_value(hosts) FROM sized2 WHERE hosts >= 5 GROUP BY ALL
  UNION ALL
  SELECT 3, NULL, room_type, stay_period, NULL, count(*), count(DISTINCT pseudo_host_id) FROM three
  GROUP BY room_type, stay_period HAVING count(DISTINCT pseudo_host_id) >= 5
)
SELECT detail, r.neighbourhood_id, neighbourhood_name, room_type, stay_period, rating_band, listings, hosts
FROM released r LEFT JOIN neighbourhood_dim d ON d.neighbourhood_id = r.neighbourhood_id
"""
