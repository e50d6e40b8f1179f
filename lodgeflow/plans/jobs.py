"""Ready-to-run jobs over a root folder holding the landed rows and the stored tables.

Each function takes ``(spark, root)`` and returns a lazy DataFrame; nothing is
collected. ``root`` holds ``<table>.parquet`` folders (see ``lodgeflow.sources.tables``).
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow import schemas as S
from lodgeflow.functions.tokens import DEFAULT_SECRET, keyed_token
from lodgeflow.operators import attributes, cleaning, graph, history, integrity, market, privacy, profile, reports
from lodgeflow.plans import load, repair
from lodgeflow.plans.store import TableStore, Version
from lodgeflow.session import checkpoint_dir, work_dir
from lodgeflow.sources import csv_files, jdbc
from lodgeflow.sources.tables import read_snapshot_rows, read_stored, read_table


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, S.FACTS)


def _dim(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, S.NEIGHBOURHOODS)


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_listings(read_snapshot_rows(spark, root))


# Cleaning ------------------------------------------------------------------

def extract_listings(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.extract_listings(read_snapshot_rows(spark, root))


def clean_listings(spark: SparkSession, root: str) -> DataFrame:
    return _clean(spark, root)


def cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.cleaning_funnel(read_snapshot_rows(spark, root))


def quarantine_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every dropped raw row with its reason, written beside the clean rows and read back."""
    raw = read_snapshot_rows(spark, root)
    out = work_dir(spark, "batches")
    rejected = cleaning.quarantine_rejected_rows(raw)
    csv_files.write_by_snapshot(_clean(spark, root), f"{out}/cleaned")
    rejected.write.parquet(f"{out}/quarantine")
    return spark.read.schema(rejected.schema).parquet(f"{out}/quarantine")


def impute_mean_rating(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.impute_mean_rating(read_snapshot_rows(spark, root))


def conflicting_listing_versions(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.conflicting_listing_versions(_clean(spark, root))


# Reports over the published fact ------------------------------------------

def host_concentration(spark: SparkSession, root: str) -> DataFrame:
    return reports.host_concentration(_fact(spark, root))


def weighted_rating(spark: SparkSession, root: str) -> DataFrame:
    return reports.weighted_rating(_fact(spark, root))


def top_neighbourhoods(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_neighbourhoods(_fact(spark, root), _dim(spark, root))


def stay_period_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.stay_period_mix(_fact(spark, root), _dim(spark, root))


def city_stay_period_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.city_stay_period_mix(_fact(spark, root))


def room_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.room_type_mix(_fact(spark, root), _dim(spark, root))


def rating_by_room_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.rating_by_room_type(_fact(spark, root))


def host_portfolio(spark: SparkSession, root: str) -> DataFrame:
    return reports.host_portfolio(_fact(spark, root))


def top_hosts(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_hosts(_fact(spark, root))


def multi_neighbourhood_hosts(spark: SparkSession, root: str) -> DataFrame:
    return reports.multi_neighbourhood_hosts(_fact(spark, root), _dim(spark, root))


def commercial_host_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.commercial_host_share(_fact(spark, root), _dim(spark, root))


def approx_host_concentration(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_host_concentration(_fact(spark, root))


# Per-snapshot history from the cleaned files ------------------------------

def _eff(spark: SparkSession, root: str) -> DataFrame:
    return history.effective_rows(_clean(spark, root))


def host_concentration_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return history.host_concentration_by_snapshot(_eff(spark, root))


def weighted_rating_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return history.weighted_rating_by_snapshot(_eff(spark, root))


def top_neighbourhoods_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return history.top_neighbourhoods_by_snapshot(_eff(spark, root))


def stay_period_mix_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return history.stay_period_mix_by_snapshot(_eff(spark, root))


def short_term_share_trend(spark: SparkSession, root: str) -> DataFrame:
    return history.short_term_share_trend(_eff(spark, root))


def neighbourhood_listing_growth(spark: SparkSession, root: str) -> DataFrame:
    return history.neighbourhood_listing_growth(_eff(spark, root), read_snapshot_rows(spark, root))


def new_and_dropped_listings(spark: SparkSession, root: str) -> DataFrame:
    return history.new_and_dropped_listings(_eff(spark, root), read_table(spark, root, S.STAGED),
                                            read_snapshot_rows(spark, root))


def snapshot_diff(spark: SparkSession, root: str, d: dt.date | None = None) -> DataFrame:
    """Changes per listing between snapshot ``d`` (default the latest) and the one before it."""
    dates = history.snapshot_dates(read_snapshot_rows(spark, root))
    if d is None:
        d = dates[-1]
    earlier = [x for x in dates if x < d]
    return history.snapshot_diff(_eff(spark, root), d, earlier[-1] if earlier else None)


def listings_changed_hands(spark: SparkSession, root: str) -> DataFrame:
    return history.listings_changed_hands(_eff(spark, root), read_table(spark, root, S.STAGED))


def listing_version_history(spark: SparkSession, root: str) -> DataFrame:
    return history.listing_version_history(_eff(spark, root))


def stay_period_conversions(spark: SparkSession, root: str) -> DataFrame:
    return history.stay_period_conversions(_eff(spark, root))


def host_handover_chains(spark: SparkSession, root: str) -> DataFrame:
    return graph.handover_components(listings_changed_hands(spark, root))


# Profiles and audits -------------------------------------------------------

def raw_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.raw_column_profile(read_snapshot_rows(spark, root))


def landing_audit(spark: SparkSession, root: str) -> DataFrame:
    return profile.landing_audit(read_snapshot_rows(spark, root))


def pending_neighbourhoods(spark: SparkSession, root: str) -> DataFrame:
    return profile.pending_neighbourhoods(_clean(spark, root), _dim(spark, root))


def stale_staged_listings(spark: SparkSession, root: str) -> DataFrame:
    return profile.stale_staged_listings(read_table(spark, root, S.STAGED), _clean(spark, root),
                                         read_snapshot_rows(spark, root))


def neighbourhood_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return profile.neighbourhood_name_variants(_clean(spark, root), _dim(spark, root))


def approx_distinct_listings_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_distinct_listings_by_snapshot(read_snapshot_rows(spark, root))


def approx_frequent_hosts(spark: SparkSession, root: str) -> DataFrame:
    return profile.frequent_hosts(read_snapshot_rows(spark, root))


# Figures from raw fields beyond the six loaded ones --------------------------

def price_by_room_type_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return attributes.price_by_room_type_by_snapshot(read_snapshot_rows(spark, root))


def license_coverage(spark: SparkSession, root: str) -> DataFrame:
    return attributes.license_coverage(read_snapshot_rows(spark, root))


def superhost_share(spark: SparkSession, root: str) -> DataFrame:
    return attributes.superhost_share(read_snapshot_rows(spark, root))


def host_churn_by_neighbourhood(spark: SparkSession, root: str) -> DataFrame:
    return attributes.host_churn_by_neighbourhood(read_snapshot_rows(spark, root), read_table(spark, root, S.STAGED))


# Integrity of the stored tables -------------------------------------------

def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_unique_keys(read_stored(spark, root))


def check_column_rules(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_column_rules(read_stored(spark, root))


def check_references(spark: SparkSession, root: str) -> DataFrame:
    t = read_stored(spark, root)
    return integrity.check_references(t[S.FACTS], t[S.PSEUDO_HOSTS], t[S.NEIGHBOURHOODS])


def host_map_audit(spark: SparkSession, root: str) -> DataFrame:
    t = read_stored(spark, root)
    return integrity.host_map_audit(t[S.STAGED], t[S.REAL_HOSTS], t[S.HOST_TOKENS], t[S.PSEUDO_HOSTS], t[S.FACTS])


def fact_staging_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = read_stored(spark, root)
    return integrity.fact_staging_reconciliation(t[S.STAGED], t[S.FACTS], t[S.NEIGHBOURHOODS], t[S.HOST_TOKENS])


def host_reidentification_audit(spark: SparkSession, root: str) -> DataFrame:
    return privacy.host_reidentification_audit(_fact(spark, root), read_snapshot_rows(spark, root),
                                               read_table(spark, root, S.HOST_TOKENS))


def anonymous_listing_release(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return privacy.anonymous_listing_release(_fact(spark, root), _dim(spark, root), k)


def disguised_short_term_listings(spark: SparkSession, root: str) -> DataFrame:
    return market.disguised_short_term_listings(read_snapshot_rows(spark, root))


def short_term_homes_nearby(spark: SparkSession, root: str, d: dt.date | None = None) -> DataFrame:
    return market.short_term_homes_nearby(read_snapshot_rows(spark, root), d)


def keyed_host_tokens(spark: SparkSession, root: str, secret: str = DEFAULT_SECRET) -> DataFrame:
    """Deterministic pseudonyms for every real host, derived from ``secret``."""
    hosts = read_table(spark, root, S.REAL_HOSTS).where(F.col("host_id").isNotNull()).select("host_id").distinct()
    return hosts.select("host_id", keyed_token(F.col("host_id"), secret).alias("pseudo_host_id"))


# Loads onto a versioned store ----------------------------------------------
#
# These jobs keep their state in a store under the session's shared checkpoint
# folder, seeded with the stored tables found in ``root``. Host tokens drawn for
# the same input are shared, so running a load again yields identical tables.

def _input_folder(spark: SparkSession, root: str, purpose: str) -> str:
    """A folder that every run over the same input files finds again."""
    files = sorted({*read_snapshot_rows(spark, root).inputFiles(), *read_table(spark, root, S.HOST_TOKENS).inputFiles()})
    return f"{checkpoint_dir(spark)}/lodgeflow-{purpose}-{hashlib.sha256(chr(10).join(files).encode()).hexdigest()[:16]}"


def _store(spark: SparkSession, root: str, purpose: str) -> TableStore:
    store = TableStore(spark, work_dir(spark, purpose), _input_folder(spark, root, "tokens"))
    store.seed(root)
    return store


def _replayed(spark: SparkSession, root: str) -> tuple[TableStore, list[Version]]:
    """Replays all snapshots; goes on with a replay of the same input that was stopped, but never reuses a finished one."""
    folder, run = _input_folder(spark, root, "replay"), 1
    dates = set(history.snapshot_dates(read_snapshot_rows(spark, root)))
    while True:
        store = TableStore(spark, f"{folder}/run-{run}", _input_folder(spark, root, "tokens"))
        store.seed(root)
        if dates - {v.snapshot_date for v in store.lineage() if v.action == "load"} or not dates:
            return store, load.replay_history(store, read_snapshot_rows(spark, root))
        run += 1


def normalise_listings(spark: SparkSession, root: str, d: dt.date | None = None) -> DataFrame:
    """Merges snapshot ``d`` (default the earliest) into the six tables; returns the new fact."""
    raw = read_snapshot_rows(spark, root)
    store = _store(spark, root, "normalise")
    v = load.load_snapshot(store, raw, d or load.earliest_snapshot(raw), keep_csv=False, check=False)
    return store.tables(v)[S.FACTS]


def refresh_snapshot(spark: SparkSession, root: str, d: dt.date | None = None) -> DataFrame:
    """The weekly all-or-nothing load of snapshot ``d`` (default the earliest)."""
    raw = read_snapshot_rows(spark, root)
    return load.refresh_snapshot(_store(spark, root, "refresh"), raw, d)


def replay_snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """Loads every landed snapshot in date order onto the stored tables; returns the final fact."""
    store, _ = _replayed(spark, root)
    return store.tables()[S.FACTS]


def rollback_last_load(spark: SparkSession, root: str, d: dt.date | None = None) -> DataFrame:
    """Loads snapshot ``d``, then rolls that load back; returns the fact as republished."""
    store = _store(spark, root, "rollback")
    load.refresh_snapshot(store, read_snapshot_rows(spark, root), d)
    return load.rollback_last_load(store)


def top_neighbourhoods_after_each_load(spark: SparkSession, root: str) -> DataFrame:
    """The top-ten report as it read after each load of a full replay."""
    return load.top_after_each_load(*_replayed(spark, root))


def merge_neighbourhood_variants(spark: SparkSession, root: str) -> DataFrame:
    """Merges neighbourhoods that differ only in spelling; returns the new fact."""
    store = _store(spark, root, "merged-names")
    return store.tables(repair.merge_neighbourhoods(store))[S.FACTS]


def update_fact_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Gives listings that changed hands their current host's token; returns the new fact."""
    store = _store(spark, root, "current-hosts")
    return store.tables(repair.update_fact_hosts(store))[S.FACTS]


def withdraw_snapshot(spark: SparkSession, root: str, d: dt.date | None = None) -> DataFrame:
    """Takes snapshot ``d`` (default the latest but one) out of a full replay; returns the fact without it."""
    store, _ = _replayed(spark, root)
    dates = history.snapshot_dates(read_snapshot_rows(spark, root))
    if not dates:
        return store.tables()[S.FACTS]
    return store.tables(repair.withdraw_snapshot(store, read_snapshot_rows(spark, root), d or dates[-2:][0]))[S.FACTS]


def erase_departed_hosts(spark: SparkSession, root: str, hosts: DataFrame | None = None) -> DataFrame:
    """Erases the real ids of ``hosts`` (default: those no landed row names any more); returns the token map left."""
    if hosts is None:
        hosts = privacy.departed_hosts(read_table(spark, root, S.REAL_HOSTS), read_snapshot_rows(spark, root))
    store = repair.without_hosts(_store(spark, root, "all-hosts"), hosts, work_dir(spark, "erased-hosts"))
    return store.tables()[S.HOST_TOKENS]


def weekly_load_and_reports(spark: SparkSession, root: str, d: dt.date | None = None) -> DataFrame:
    """Loads one snapshot, then writes the four reports from the published tables."""
    store = _store(spark, root, "weekly")
    return load.weekly_run(store, read_snapshot_rows(spark, root), f"{store.root}/reports", d)


def write_report_csv(spark: SparkSession, root: str) -> DataFrame:
    """Writes the four reports of the stored tables as CSV files; returns the top-ten file read back."""
    out = work_dir(spark, "reports")
    paths = load.write_reports(read_stored(spark, root), out)
    return load.read_top_report(spark, paths["top_neighbourhoods"])


def write_stage_csv(spark: SparkSession, root: str) -> DataFrame:
    """Saves every snapshot's clean rows as CSV backups and reads them back typed."""
    out = work_dir(spark, "stage-csv")
    csv_files.write_stage_csv(_clean(spark, root), out)
    return csv_files.read_stage_csv(spark, out)


def export_tables_jdbc(spark: SparkSession, root: str, url: str = jdbc.EMBEDDED_URL) -> DataFrame:
    """Exports the six stored tables over JDBC and reads the fact back from the database."""
    jdbc.export_tables(read_stored(spark, root), url)
    return jdbc.read_fact_jdbc(spark, url)
