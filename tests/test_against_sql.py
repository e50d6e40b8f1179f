"""Each query against its reference SQL, run by DuckDB over the same tables."""

import pytest

from lodgeflow.operators import (attributes_sql, cleaning_sql, history_sql, integrity_sql, market_sql, privacy_sql,
                                 profile_sql, reports_sql)
from lodgeflow.plans import jobs, repair_sql
from tests.helpers import assert_same, duck, scale_dir

CASES = [
    ("extract_listings", cleaning_sql.EXTRACT_LISTINGS_SQL, False),
    ("clean_listings", cleaning_sql.CLEAN_LISTINGS_SQL, False),
    ("cleaning_funnel", cleaning_sql.CLEANING_FUNNEL_SQL, False),
    ("quarantine_rejected_rows", cleaning_sql.QUARANTINE_REJECTED_ROWS_SQL, False),
    ("impute_mean_rating", cleaning_sql.IMPUTE_MEAN_RATING_SQL, False),
    ("conflicting_listing_versions", cleaning_sql.CONFLICTING_LISTING_VERSIONS_SQL, False),
    ("host_concentration", reports_sql.HOST_CONCENTRATION_SQL, False),
    ("weighted_rating", reports_sql.WEIGHTED_RATING_SQL, True),
    ("top_neighbourhoods", reports_sql.TOP_NEIGHBOURHOODS_SQL, True),
    ("stay_period_mix", reports_sql.STAY_PERIOD_MIX_SQL, False),
    ("city_stay_period_mix", reports_sql.CITY_STAY_PERIOD_MIX_SQL, False),
    ("room_type_mix", reports_sql.ROOM_TYPE_MIX_SQL, False),
    ("rating_by_room_type", reports_sql.RATING_BY_ROOM_TYPE_SQL, False),
    ("host_portfolio", reports_sql.HOST_PORTFOLIO_SQL, False),
    ("top_hosts", reports_sql.TOP_HOSTS_SQL, True),
    ("multi_neighbourhood_hosts", reports_sql.MULTI_NEIGHBOURHOOD_HOSTS_SQL, False),
    ("commercial_host_share", reports_sql.COMMERCIAL_HOST_SHARE_SQL, False),
    ("host_concentration_by_snapshot", history_sql.HOST_CONCENTRATION_BY_SNAPSHOT_SQL, False),
    ("weighted_rating_by_snapshot", history_sql.WEIGHTED_RATING_BY_SNAPSHOT_SQL, False),
    ("top_neighbourhoods_by_snapshot", history_sql.TOP_NEIGHBOURHOODS_BY_SNAPSHOT_SQL, False),
    ("stay_period_mix_by_snapshot", history_sql.STAY_PERIOD_MIX_BY_SNAPSHOT_SQL, False),
    ("short_term_share_trend", history_sql.SHORT_TERM_SHARE_TREND_SQL, False),
    ("neighbourhood_listing_growth", history_sql.NEIGHBOURHOOD_LISTING_GROWTH_SQL, False),
    ("new_and_dropped_listings", history_sql.NEW_AND_DROPPED_LISTINGS_SQL, False),
    ("snapshot_diff", history_sql.SNAPSHOT_DIFF_SQL, False),
    ("listings_changed_hands", history_sql.LISTINGS_CHANGED_HANDS_SQL, False),
    ("host_handover_chains", history_sql.HOST_HANDOVER_CHAINS_SQL, False),
    ("listing_version_history", history_sql.LISTING_VERSION_HISTORY_SQL, False),
    ("raw_column_profile", profile_sql.RAW_COLUMN_PROFILE_SQL, False),
    ("landing_audit", profile_sql.LANDING_AUDIT_SQL, False),
    ("pending_neighbourhoods", profile_sql.PENDING_NEIGHBOURHOODS_SQL, False),
    ("stale_staged_listings", profile_sql.STALE_STAGED_LISTINGS_SQL, False),
    ("neighbourhood_name_variants", profile_sql.NEIGHBOURHOOD_NAME_VARIANTS_SQL, False),
    ("approx_frequent_hosts", profile_sql.APPROX_FREQUENT_HOSTS_SQL, False),
    ("check_unique_keys", integrity_sql.CHECK_UNIQUE_KEYS_SQL, False),
    ("check_column_rules", integrity_sql.CHECK_COLUMN_RULES_SQL, False),
    ("check_references", integrity_sql.CHECK_REFERENCES_SQL, False),
    ("host_map_audit", integrity_sql.HOST_MAP_AUDIT_SQL, False),
    ("fact_staging_reconciliation", integrity_sql.FACT_STAGING_RECONCILIATION_SQL, False),
    ("price_by_room_type_by_snapshot", attributes_sql.PRICE_BY_ROOM_TYPE_BY_SNAPSHOT_SQL, False),
    ("license_coverage", attributes_sql.LICENSE_COVERAGE_SQL, False),
    ("superhost_share", attributes_sql.SUPERHOST_SHARE_SQL, False),
    ("host_churn_by_neighbourhood", attributes_sql.HOST_CHURN_BY_NEIGHBOURHOOD_SQL, False),
    ("stay_period_conversions", history_sql.STAY_PERIOD_CONVERSIONS_SQL, False),
    ("host_reidentification_audit", privacy_sql.HOST_REIDENTIFICATION_AUDIT_SQL, False),
    ("merge_neighbourhood_variants", repair_sql.MERGE_NEIGHBOURHOOD_VARIANTS_SQL, False),
    ("erase_departed_hosts", privacy_sql.ERASE_DEPARTED_HOSTS_SQL, False),
    ("update_fact_hosts", repair_sql.UPDATE_FACT_HOSTS_SQL, False),
    ("anonymous_listing_release", privacy_sql.ANONYMOUS_LISTING_RELEASE_SQL, False),
    ("disguised_short_term_listings", market_sql.DISGUISED_SHORT_TERM_LISTINGS_SQL, False),
    ("short_term_homes_nearby", market_sql.SHORT_TERM_HOMES_NEARBY_SQL, False),
    ("keyed_host_tokens", integrity_sql.KEYED_HOST_TOKENS_SQL, False),
]

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, scale, name, sql, ordered):
    root = scale_dir(scale)
    df = getattr(jobs, name)(spark, root)
    assert_same(df, duck(root), sql, ordered=ordered)
