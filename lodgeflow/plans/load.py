"""The weekly load and its relatives: refresh, replay, rollback and the end-to-end run.

A load cleans one landed snapshot, merges it into the current version of the
six stored tables, writes the result to a new version folder, checks keys,
columns and references, and only then publishes. Any failure publishes
nothing and leaves the previous version readable. Random tokens for new
hosts are drawn once and kept, so a rerun after a stop at any point rebuilds
identical tables.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow import schemas as S
from lodgeflow.operators import cleaning, integrity, merge, reports
from lodgeflow.operators.history import effective_rows, snapshot_dates
from lodgeflow.plans.store import ADDED, TableStore, Version
from lodgeflow.sources.csv_files import read_report_lines, write_report_csv, write_text_csv
from lodgeflow.sources.tables import table_path

log = logging.getLogger(__name__)


class LoadRejected(RuntimeError):
    """The new tables broke a key, column or reference rule; nothing was published."""


def _readable(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(1).collect()
        return True
    except Exception as err:
        text = str(err)
        if "PATH_NOT_FOUND" in text or "UNABLE_TO_INFER_SCHEMA" in text or "does not exist" in text:
            return False
        raise


def persisted_new_tokens(store: TableStore, old_tokens: DataFrame, real_hosts: DataFrame, mode: str = "random",
                         secret: str | None = None) -> DataFrame:
    """Tokens for hosts the map lacks, drawn once per host and then reused by every rerun.

    Random tokens are kept in a pool of the store's private folder: a load that stops, or is repeated
    from the same tables, finds the tokens it drew before and only draws for hosts that have none.
    """
    if mode == "keyed":
        if not secret:
            raise ValueError("keyed host tokens need a secret")
        return merge.extend_pseudonyms(old_tokens, real_hosts, mode, secret)
    spark, pool = store.spark, store.pending_tokens
    lacking = real_hosts.select("host_id").where("host_id IS NOT NULL").distinct().join(
        merge.keyed(old_tokens.select("host_id")), "host_id", "left_anti")

    def drawn() -> DataFrame:
        if not _readable(spark, pool):
            return spark.createDataFrame([], S.TABLE_SCHEMAS[S.HOST_TOKENS])
        rows = spark.read.schema(S.TABLE_SCHEMAS[S.HOST_TOKENS]).parquet(pool)
        # Two loads at once may draw for the same host; the smaller token then counts for both.
        return rows.groupBy("host_id").agg(F.min("pseudo_host_id").alias("pseudo_host_id"))

    merge.extend_pseudonyms(drawn(), lacking, mode).select("pseudo_host_id", "host_id").write.mode("append").parquet(pool)
    return drawn().join(merge.keyed(lacking), "host_id", "left_semi").select("pseudo_host_id", "host_id")


LATEST, FIRST_SEEN = "latest_rows", "first_hosts"
LATEST_SCHEMA = T.StructType([T.StructField("listing_id", T.LongType()), T.StructField("snapshot_date", T.DateType())]
                             + [f for f in S.STAGED_SCHEMA.fields if f.name != "listing_id"])
FIRST_SCHEMA = T.StructType([T.StructField("listing_id", T.LongType()), T.StructField("first_date", T.DateType()),
                             T.StructField("first_host", T.LongType())])


REMEMBERED = {LATEST: LATEST_SCHEMA, FIRST_SEEN: FIRST_SCHEMA}


def remembered(store: TableStore, version: Version, name: str) -> DataFrame:
    """What a version knows of earlier snapshots; nothing if it is made of tables from elsewhere."""
    path = table_path(version.location, name)
    return store.spark.read.schema(REMEMBERED[name]).parquet(path) if _readable(store.spark, path) else (
        store.spark.createDataFrame([], REMEMBERED[name]))


def remember_snapshots(store: TableStore, number: int, base: Version, eff: DataFrame,
                       dates: list[dt.date]) -> tuple[DataFrame, DataFrame]:
    """Writes, beside the version's tables, the latest row and the first host of every listing loaded so far.

    ``eff`` holds the effective rows of the snapshots in ``dates``, replacing what was known of them.
    These tables tell which snapshot a stored value came from, so a file that lands late never
    overrides a later one, whichever kind of load brought that.
    """

    def written(name: str, rows: DataFrame) -> DataFrame:
        path = table_path(store.new_location(number), name)
        rows.write.mode("overwrite").parquet(path)
        return store.spark.read.schema(rows.schema).parquet(path)

    values = LATEST_SCHEMA.fieldNames()[1:]
    latest = remembered(store, base, LATEST).where(~F.col("snapshot_date").isin(dates)).unionByName(
        eff.select("listing_id", *values)).groupBy("listing_id").agg(
        F.max_by(F.struct(*values), "snapshot_date").alias("v")).select("listing_id", "v.*")
    first = remembered(store, base, FIRST_SEEN).where(~F.col("first_date").isin(dates)).unionByName(
        eff.select("listing_id", F.col("snapshot_date").alias("first_date"), F.col("host_id").alias("first_host"))
    ).groupBy("listing_id").agg(F.min(F.struct("first_date", "first_host")).alias("v")).select("listing_id", "v.*")
    return tuple(in_parallel(lambda: written(LATEST, latest), lambda: written(FIRST_SEEN, first)))


def check_before_publish(tables: dict[str, DataFrame]) -> None:
    row = integrity.violation_counts(tables).first()
    bad = {k: v for k, v in row.asDict().items() if v}
    if bad:
        raise LoadRejected(f"new tables break integrity rules: {bad}")


def in_parallel(*steps):
    """Runs independent Spark jobs from separate driver threads; Spark schedules them side by side."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def load_snapshot(store: TableStore, raw: DataFrame, d: dt.date, keep_csv: bool = True,
                  check: bool = True, token_mode: str = "random", secret: str | None = None) -> Version:
    """Cleans snapshot ``d`` of ``raw`` and publishes it onto the store's current version.

    Each new table is written once and read back before the next step uses
    it; steps that do not depend on each other run as concurrent jobs. The
    date filter on the raw rows reaches the Parquet scan.
    """
    base = store.current()
    if base is None:
        raise RuntimeError("seed the store before loading")
    old = store.tables(base)
    number = store.next_number()
    batch = raw.where(F.col("snapshot_date") == F.lit(d))
    clean = cleaning.clean_listings(batch).persist()
    backups = store.private_path("batches", f"snapshot_date={d.isoformat()}")
    try:
        steps = [lambda: store.write_table(
            number, S.STAGED, merge.upsert_replace(old[S.STAGED], merge.latest_per_key(clean))),
            lambda: remember_snapshots(store, number, base, effective_rows(clean), [d])]
        if keep_csv:
            steps.append(lambda: write_text_csv(cleaning.extract_listings(batch), f"{backups}/extracted"))
            steps.append(lambda: write_text_csv(clean, f"{backups}/cleaned"))
            steps.append(lambda: write_text_csv(cleaning.quarantine_rejected_rows(batch), f"{backups}/quarantine"))
        staged = in_parallel(*steps)[0]
    finally:
        clean.unpersist()
    new: dict[str, DataFrame] = {S.STAGED: staged}
    # Real hosts, the extended dimension and the new tokens depend only on staging and the old tables.
    real_rows = merge.insert_missing(old[S.REAL_HOSTS], staged, "host_id")
    new[S.REAL_HOSTS], new[S.NEIGHBOURHOODS], fresh = in_parallel(
        lambda: store.extend_table(base, number, S.REAL_HOSTS, merge.missing_rows(old[S.REAL_HOSTS], staged, "host_id")),
        lambda: store.write_table(number, S.NEIGHBOURHOODS, merge.extend_dimension(old[S.NEIGHBOURHOODS], staged)),
        lambda: persisted_new_tokens(store, old[S.HOST_TOKENS], real_rows, token_mode, secret),
    )
    tokens = old[S.HOST_TOKENS].unionByName(fresh)
    new[S.HOST_TOKENS], new[S.PSEUDO_HOSTS], new[S.FACTS] = in_parallel(
        lambda: store.extend_table(base, number, S.HOST_TOKENS, fresh),
        lambda: store.extend_table(base, number, S.PSEUDO_HOSTS, merge.missing_rows(
            old[S.PSEUDO_HOSTS], tokens, "pseudo_host_id")),
        lambda: store.write_table(number, S.FACTS, merge.upsert_partial(
            old[S.FACTS], staged, new[S.NEIGHBOURHOODS], tokens)),
    )
    if check:
        check_before_publish(new)
    log.info("publishing version %s for snapshot %s", number, d)
    return store.publish(number, base, d, "load", ADDED)


def earliest_snapshot(raw: DataFrame) -> dt.date:
    return raw.agg(F.min("snapshot_date")).first()[0]


def refresh_snapshot(store: TableStore, raw: DataFrame, d: dt.date | None = None) -> DataFrame:
    """The weekly load of snapshot ``d`` (default the earliest); returns the published fact."""
    d = d or earliest_snapshot(raw)
    v = load_snapshot(store, raw, d)
    return store.tables(v)[S.FACTS]


def loaded_snapshots(store: TableStore) -> list[dt.date]:
    """The snapshots that the current tables are made of, in the order of their loads."""
    dates: list[dt.date] = []
    for v in store.lineage():
        action = store.written_by(v)
        if action in ("load", "withdraw"):
            dates = [d for d in dates if d != v.snapshot_date] + [v.snapshot_date] * (action == "load")
    return dates


def replay_history(store: TableStore, raw: DataFrame, token_mode: str = "random",
                   secret: str | None = None) -> list[Version]:
    """Loads every snapshot in date order, each onto the previous result; resumes after a stop."""
    done = loaded_snapshots(store)
    for d in snapshot_dates(raw):
        if d not in done:
            load_snapshot(store, raw, d, token_mode=token_mode, secret=secret)
    return [v for v in store.lineage() if v.action == "load"]


def rollback_last_load(store: TableStore) -> DataFrame:
    """Republishes the six tables as they were before the latest load."""
    v = store.rollback()
    return store.tables(v)[S.FACTS]


def top_after_each_load(store: TableStore, loads: list[Version], k: int = 10) -> DataFrame:
    """The top-ten report as it read after each load, ranked 1 to k."""
    frames = []
    for v in loads:
        t = store.tables(v)
        top = reports.top_neighbourhoods(t[S.FACTS], t[S.NEIGHBOURHOODS], k)
        frames.append(top.select(
            F.lit(v.snapshot_date).alias("snapshot_date"),
            F.row_number().over(_rank_window()).cast("int").alias("rank"),
            *top.columns,
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _rank_window() -> Window:
    # At most k rows per load reach this window.
    return Window.orderBy(*reports.top_order())


REPORTS = ("host_concentration", "weighted_rating", "top_neighbourhoods", "stay_period_mix")


def report_frames(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    fact, dim = tables[S.FACTS], tables[S.NEIGHBOURHOODS]
    return {
        "host_concentration": reports.host_concentration(fact),
        "weighted_rating": reports.weighted_rating(fact),
        "top_neighbourhoods": reports.top_neighbourhoods(fact, dim),
        "stay_period_mix": reports.stay_period_mix(fact, dim),
    }


def write_reports(tables: dict[str, DataFrame], out: str) -> dict[str, str]:
    """Writes the four reports, one CSV file each, replacing earlier ones."""
    paths = {}
    for name, frame in report_frames(tables).items():
        paths[name] = f"{out.rstrip('/')}/{name}"
        write_report_csv(frame, paths[name])
    return paths


def read_top_report(spark: SparkSession, path: str) -> DataFrame:
    cols = ["neighbourhood_name", "neighbourhood_id", "weighted_avg_listing_per_host_per_neighbourhood",
            "weighted_avg_review_scores_rating_per_neighbourhood"]
    return read_report_lines(spark, path, cols)


def weekly_run(store: TableStore, raw: DataFrame, reports_dir: str, d: dt.date | None = None) -> DataFrame:
    """Loads one snapshot, then writes the four reports from the tables it published.

    Reports start only after the load has published; a failed load raises
    before any report file is touched.
    """
    d = d or earliest_snapshot(raw)
    v = load_snapshot(store, raw, d)
    tables = store.tables(v)
    write_reports(tables, reports_dir)
    return reports.stay_period_mix(tables[S.FACTS], tables[S.NEIGHBOURHOODS])
