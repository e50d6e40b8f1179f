"""The weekly load on hand-written snapshots: cleaning, the three conflict policies, publishing."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lodgeflow import schemas as S
from lodgeflow.operators import cleaning
from lodgeflow.plans import load
from tests.fixtures import BIG_ID, D1, snapshot_rows


def _table(store, name, key):
    return {r[key]: r for r in store.tables()[name].collect()}


@pytest.fixture()
def raw(spark):
    return snapshot_rows(spark)


def test_cleaning_rules(spark, raw):
    clean = cleaning.clean_listings(raw.where(F.col("snapshot_date") == D1)).collect()
    by_line = {r.source_line: r for r in clean}
    assert sorted(by_line) == [1, 3, 4, 5, 12, 13]
    assert by_line[5].review_scores_rating == Decimal("4.68")
    assert by_line[5].minimum_nights == -1
    assert by_line[12].listing_id == int(BIG_ID)


def test_funnel_and_quarantine_cover_every_row(spark, raw):
    funnel = {r.source_file: r for r in cleaning.cleaning_funnel(raw).collect()}
    f1 = funnel["landing/snapshot_date=2025-03-01/listings-000.csv.gz"]
    assert (f1.rows_in, f1.after_missing, f1.after_duplicates, f1.after_room_type, f1.after_ranges) == (14, 12, 10, 9, 6)
    q = cleaning.quarantine_rejected_rows(raw).where(F.col("snapshot_date") == D1).collect()
    reasons = {r.source_line: r.reason for r in q}
    assert reasons == {2: "duplicate", 6: "zero_nights", 7: "rating_range", 8: "rating_range", 9: "room_type",
                       10: "missing_value", 11: "missing_value", 14: "duplicate"}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_weekly_run_matches_sql(spark, scale):
    from lodgeflow.plans import jobs
    from lodgeflow.plans.load_sql import WEEKLY_LOAD_AND_REPORTS_SQL
    from tests.helpers import assert_same, duck, scale_dir

    root = scale_dir(scale)
    assert_same(jobs.weekly_load_and_reports(spark, root), duck(root), WEEKLY_LOAD_AND_REPORTS_SQL)


def test_top_after_each_load_matches_sql(spark):
    from lodgeflow.plans import jobs
    from lodgeflow.plans.load_sql import TOP_NEIGHBOURHOODS_AFTER_EACH_LOAD_SQL
    from tests.helpers import assert_same, duck, scale_dir

    root = scale_dir("sf0.001")
    assert_same(jobs.top_neighbourhoods_after_each_load(spark, root), duck(root), TOP_NEIGHBOURHOODS_AFTER_EACH_LOAD_SQL)
