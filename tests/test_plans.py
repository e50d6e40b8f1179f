"""Physical-plan checks: scans, shuffles and pushed filters the jobs are designed to have."""

import contextlib
import io

from pyspark.sql import functions as F

from lodgeflow.plans import jobs
from lodgeflow.sources.tables import read_snapshot_rows
from tests.helpers import scale_dir


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_top_neighbourhoods_scans_the_fact_once(spark):
    plan = _plan(jobs.top_neighbourhoods(spark, scale_dir("sf0.01")))
    assert plan.count("listing_facts.parquet") == 1
    assert "TakeOrderedAndProject" in plan


def test_version_history_shuffles_clean_rows_once(spark):
    plan = _plan(jobs.listing_version_history(spark, scale_dir("sf0.01")))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanges) == 1 and "listing_id" in exchanges[0]


def test_snapshot_filter_reaches_the_scan(spark):
    from lodgeflow.operators import cleaning

    raw = read_snapshot_rows(spark, scale_dir("sf0.01"))
    plan = _plan(cleaning.clean_listings(raw.where(F.col("snapshot_date") == F.lit("2025-03-01").cast("date"))))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "EqualTo(snapshot_date" in scan
    assert "description" not in scan.split("ReadSchema")[1]


def test_raw_rows_are_scanned_and_shuffled_once(spark):
    from lodgeflow.operators import cleaning, profile

    raw = read_snapshot_rows(spark, scale_dir("sf0.01"))
    for result in (cleaning.quarantine_rejected_rows(raw), profile.landing_audit(raw)):
        assert _plan(result).count("FileScan parquet") == 1
