"""Reference SQL for the fact after neighbourhood spellings are merged."""

MERGE_NEIGHBOURHOOD_VARIANTS_SQL = """
WITH named AS (
  SELECT neighbourhood_id AS id, upper(trim(nfc_normalize(neighbourhood_name))) AS fold,
         (SELECT count(*) FROM listing_facts f WHERE f.neighbourhood_id = d.neighbourhood_id) AS n
  FROM neighbourhood_dim d WHERE neighbourhood_name IS NOT NULL
),
kept AS (SELECT id, first_value(id) OVER (PARTITION BY fold ORDER BY n DESC, id) AS kept_id FROM named)
SELECT listing_id, pseudo_host_id, coalesce(kept_id, neighbourhood_id) AS neighbourhood_id, room_type, minimum_nights,
       review_scores_rating
FROM listing_facts LEFT JOIN kept ON kept.id = neighbourhood_id
"""

UPDATE_FACT_HOSTS_SQL = """
WITH owned AS (
  SELECT DISTINCT host_id, pseudo_host_id FROM host_tokens
  WHERE host_id IS NOT NULL AND pseudo_host_id IN (SELECT pseudo_host_id FROM pseudo_hosts)
)
SELECT f.listing_id,
       CASE WHEN EXISTS (SELECT 1 FROM owned o WHERE o.host_id = s.host_id AND o.pseudo_host_id = f.pseudo_host_id)
            THEN f.pseudo_host_id
            ELSE coalesce((SELECT min(pseudo_host_id) FROM owned o WHERE o.host_id = s.host_id), f.pseudo_host_id)
       END AS pseudo_host_id, f.neighbourhood_id, f.room_type, f.minimum_nights, f.review_scores_rating
FROM listing_facts f LEFT JOIN staged_listings s ON s.listing_id = f.listing_id
"""
