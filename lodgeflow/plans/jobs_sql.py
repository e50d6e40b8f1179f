"""Reference SQL (DuckDB) for jobs in ``lodgeflow.plans.jobs`` whose output the stored tables determine."""

from lodgeflow.operators.reports_sql import TOP_CTES
from lodgeflow.operators.sql_parts import CLEAN_CTES

WRITE_STAGE_CSV_SQL = f"""
WITH {CLEAN_CTES}
SELECT listing_id, host_id, neighbourhood_name, room_type, minimum_nights, review_scores_rating, snapshot_date
FROM clean
"""

# The fact exported over JDBC and read back, and the fact republished by a rollback, both equal the stored fact.
EXPORT_TABLES_JDBC_SQL = """
SELECT listing_id, pseudo_host_id, neighbourhood_id, room_type, minimum_nights, review_scores_rating
FROM listing_facts
"""

ROLLBACK_LAST_LOAD_SQL = EXPORT_TABLES_JDBC_SQL

WRITE_REPORT_CSV_SQL = TOP_CTES + """
SELECT CAST(row_number() OVER (ORDER BY w1 DESC NULLS FIRST, w2 DESC NULLS FIRST, neighbourhood_id ASC) AS INTEGER)
         AS line_number,
       neighbourhood_name, CAST(neighbourhood_id AS VARCHAR) AS neighbourhood_id,
       CAST(w1 AS VARCHAR) AS weighted_avg_listing_per_host_per_neighbourhood,
       CAST(w2 AS VARCHAR) AS weighted_avg_review_scores_rating_per_neighbourhood
FROM top
"""
