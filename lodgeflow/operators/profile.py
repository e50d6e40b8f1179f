"""Profiles and audits of the landed rows against the stored dimension and staging table."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow import schemas as S
from lodgeflow.functions.values import is_missing, is_present
from lodgeflow.operators.reports import with_broadcast_total

STALE_DAYS = 7


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Per snapshot and loaded raw column: rows, missing values and distinct present texts."""
    cells = raw.select("snapshot_date", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in S.RAW_FIELDS
    ])).alias("cell")).select("snapshot_date", "cell.column_name", "cell.value")
    missing = is_missing(F.col("value"))
    # Distinct present texts per column: collapse repeats map-side first, then count per column.
    per_value = cells.select("snapshot_date", "column_name", F.when(~missing, F.col("value")).alias("value"),
                             missing.alias("missing")).groupBy("snapshot_date", "column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("missing").alias("missing"))
    return per_value.groupBy("snapshot_date", "column_name").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("missing").cast("bigint").alias("missing"),
        F.count("value").cast("bigint").alias("distinct_present"),
    )


def landing_audit(raw: DataFrame, stale_days: int = STALE_DAYS) -> DataFrame:
    """Per landed file: size, whether a later snapshot's file landed first, stale rows and distinct ids."""
    scraped = F.try_to_date(F.col("last_scraped"), "yyyy-MM-dd")
    stale = F.coalesce(F.datediff(F.col("snapshot_date"), scraped) > stale_days, F.lit(False))
    per_id = raw.select("source_file", "snapshot_date", "landed_at", stale.alias("stale"),
                        F.when(is_present(F.col("id")), F.col("id")).alias("id")).groupBy(
        "source_file", "snapshot_date", "id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("stale").alias("stale_rows"), F.max("landed_at").alias("landed_at"))
    files = per_id.groupBy("source_file", "snapshot_date").agg(
        F.max("landed_at").alias("landed_at"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("stale_rows").cast("bigint").alias("stale_rows"),
        F.count("id").cast("bigint").alias("distinct_ids"),
    )
    # One row per file, so a single window over all of them is small. Later dates come first in it.
    later = Window.orderBy(-F.unix_date("snapshot_date")).rangeBetween(Window.unboundedPreceding, -1)
    first_later = F.min(F.when(F.col("snapshot_date").isNotNull(), F.col("landed_at"))).over(later)
    return files.select(
        "source_file", "snapshot_date", "landed_at", "rows", "stale_rows",
        F.coalesce(first_later < F.col("landed_at"), F.lit(False)).alias("out_of_order"),
        "distinct_ids",
    )


def pending_neighbourhoods(clean: DataFrame, dim: DataFrame) -> DataFrame:
    """Clean neighbourhood names the stored dimension does not hold yet (exact comparison)."""
    names = clean.groupBy("neighbourhood_name").agg(
        F.min("snapshot_date").alias("first_snapshot"), F.count(F.lit(1)).cast("bigint").alias("clean_rows"))
    return names.join(dim.select("neighbourhood_name"), "neighbourhood_name", "left_anti").select(
        "neighbourhood_name", "first_snapshot", "clean_rows",
        F.char_length("neighbourhood_name").cast("int").alias("name_length"))


def stale_staged_listings(staged: DataFrame, clean: DataFrame, raw: DataFrame) -> DataFrame:
    """Staged listings no landed snapshot carries any more; ``seen_raw`` if a raw row still names them."""
    stale = staged.join(clean.select("listing_id"), "listing_id", "left_anti")
    raw_ids = raw.select(F.expr("try_cast(id AS BIGINT)").alias("listing_id")).where(
        F.col("listing_id").isNotNull()).distinct().withColumn("seen_raw", F.lit(True))
    return stale.join(raw_ids, "listing_id", "left").select(
        "listing_id", *S.LISTING_VALUES, F.coalesce(F.col("seen_raw"), F.lit(False)).alias("seen_raw"))


def fold_name(names: Column) -> Column:
    """NFC form, edge white space removed, then upper case; the function ships to executors by value, needing no install there."""

    def fold(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        return values.map(lambda v: ud.normalize("NFC", v).strip().upper(), na_action="ignore")

    return F.pandas_udf(fold, T.StringType())(names)


def neighbourhood_name_variants(clean: DataFrame, dim: DataFrame) -> DataFrame:
    """Neighbourhood spellings that differ only by case, edge blanks or Unicode form.

    Folding runs in a vectorised UDF over the distinct spellings only, whose
    number is bounded by the neighbourhood names, not by the rows.
    """
    from_clean = clean.groupBy("neighbourhood_name").agg(F.count(F.lit(1)).alias("clean_rows")).select(
        "neighbourhood_name", "clean_rows", F.lit(None).cast("int").alias("neighbourhood_id"))
    from_dim = dim.where(F.col("neighbourhood_name").isNotNull()).select(
        "neighbourhood_name", F.lit(0).cast("bigint").alias("clean_rows"), "neighbourhood_id")
    spellings = from_clean.unionByName(from_dim).groupBy("neighbourhood_name").agg(
        F.sum("clean_rows").alias("clean_rows"),
        F.collect_set("neighbourhood_id").alias("ids"))
    folded = spellings.where(F.col("neighbourhood_name").isNotNull()).withColumn(
        "folded_name", fold_name(F.col("neighbourhood_name")))
    g = folded.groupBy("folded_name").agg(
        F.array_sort(F.collect_list("neighbourhood_name")).alias("spellings"),
        F.array_sort(F.flatten(F.collect_list("ids"))).alias("dimension_ids"),
        F.sum("clean_rows").cast("bigint").alias("clean_rows"),
    )
    return g.where(F.size("spellings") >= 2).select("folded_name", "spellings", "dimension_ids", "clean_rows")


def approx_distinct_listings_by_snapshot(raw: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per snapshot: exact rows and HyperLogLog++ estimates of distinct listing and host id texts."""
    return raw.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct(F.when(is_present(F.col("id")), F.col("id")), rsd).cast("bigint").alias("listing_estimate"),
        F.approx_count_distinct(F.when(is_present(F.col("host_id")), F.col("host_id")), rsd).cast("bigint")
        .alias("host_estimate"),
    )


def frequent_hosts(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Host id texts holding at least ``share`` of the rows with a present host.

    Counts are exact: a map-side partial count per host, one shuffle, then a
    filter against the one-row total joined back by broadcast.
    """
    present = raw.where(is_present(F.col("host_id"))).select("host_id")
    counts = with_broadcast_total(present.groupBy("host_id").agg(F.count(F.lit(1)).alias("estimated_rows")),
                                  "estimated_rows", "present_rows")
    return counts.where(
        F.col("estimated_rows") >= F.col("present_rows") * F.lit(share)).select(
        "host_id", F.col("estimated_rows").cast("bigint").alias("estimated_rows"),
        (F.col("estimated_rows") / F.col("present_rows")).cast("double").alias("share"))
