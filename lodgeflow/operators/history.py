"""Per-snapshot analyses straight from the cleaned files.

A listing's *effective row* in snapshot ``d`` is its clean row of ``d`` with
the highest ``source_line`` (the row the weekly upsert would keep). All
windows here are partitioned by listing (bounded by the number of
snapshots) or run over per-snapshot aggregates (bounded by the number of
neighbourhood names), never over all rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow import schemas as S
from lodgeflow.functions.exact import mean_of_cents, percent_of, round_div, weighted_share
from lodgeflow.operators.reports import _period_rows, _short_and_total


def effective_rows(clean: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per (snapshot_date, listing_id): the clean row with the highest source_line."""
    order, values = F.struct("source_line", "source_file"), [*S.LISTING_VALUES, *extra]
    return clean.groupBy("snapshot_date", "listing_id").agg(
        F.max_by(F.struct(*values), order).alias("v")
    ).select("snapshot_date", "listing_id", *[F.col(f"v.{c}").alias(c) for c in values])


def snapshot_calendar(dates: DataFrame) -> DataFrame:
    """Distinct snapshot dates with the previous and next one (a handful of rows per year).

    ``dates`` needs only a ``snapshot_date`` column; pass the raw rows so the
    calendar costs one pruned column scan, not another cleaning pass.
    """
    w = Window.orderBy("snapshot_date")
    return dates.select("snapshot_date").distinct().select(
        "snapshot_date",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        F.lead("snapshot_date").over(w).alias("next_date"),
    )


def _name_metrics(eff: DataFrame) -> DataFrame:
    """Per (snapshot, name): n effective rows, h distinct hosts, s rating sum, and the snapshot total."""
    per_host = eff.groupBy("snapshot_date", "neighbourhood_name", "host_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("review_scores_rating").alias("s")
    )
    g = per_host.groupBy("snapshot_date", "neighbourhood_name").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.count("host_id").cast("bigint").alias("h"),
        F.sum("s").cast("decimal(14,2)").alias("s"),
    )
    # Rows per snapshot here are bounded by the number of neighbourhood names.
    return g.withColumn("total_n", F.sum("n").over(Window.partitionBy("snapshot_date")).cast("bigint"))


def host_concentration_by_snapshot(eff: DataFrame) -> DataFrame:
    """Listings per host by neighbourhood name for every snapshot, keyed by name and real host."""
    m = _name_metrics(eff)
    avg = round_div(F.col("n"), F.col("h"))
    return m.select(
        "snapshot_date", "neighbourhood_name",
        F.col("n").alias("listing_per_neighbourhood"),
        F.col("h").alias("host_per_neighbourhood"),
        avg.alias("avg_listing_per_host_per_neighbourhood"),
        F.col("total_n").alias("total_listings"),
        weighted_share(avg, F.col("n"), F.col("total_n")).alias("weighted_avg_listing_per_host_per_neighbourhood"),
    )


def weighted_rating_by_snapshot(eff: DataFrame) -> DataFrame:
    """Mean rating and its share-weighted form per neighbourhood name for every snapshot."""
    m = _name_metrics(eff)
    avg = mean_of_cents(F.col("s"), F.col("n"))
    return m.select(
        "snapshot_date", "neighbourhood_name",
        F.col("n").alias("listing_per_neighbourhood"),
        F.col("s").alias("total_review_scores_rating_per_neighbourhood"),
        avg.alias("avg_review_scores_rating_per_neighbourhood"),
        F.col("total_n").alias("total_listings"),
        weighted_share(avg, F.col("n"), F.col("total_n")).alias("weighted_avg_review_scores_rating_per_neighbourhood"),
    )


def top_neighbourhoods_by_snapshot(eff: DataFrame, k: int = 10) -> DataFrame:
    """The k leading neighbourhood names of every snapshot, ranked like the top-ten report."""
    m = _name_metrics(eff)
    w1 = weighted_share(round_div(F.col("n"), F.col("h")), F.col("n"), F.col("total_n"))
    w2 = weighted_share(mean_of_cents(F.col("s"), F.col("n")), F.col("n"), F.col("total_n"))
    scored = m.select("snapshot_date", "neighbourhood_name",
                      w1.alias("weighted_avg_listing_per_host_per_neighbourhood"),
                      w2.alias("weighted_avg_review_scores_rating_per_neighbourhood"))
    rank = F.row_number().over(Window.partitionBy("snapshot_date").orderBy(
        F.desc_nulls_first("weighted_avg_listing_per_host_per_neighbourhood"),
        F.desc_nulls_first("weighted_avg_review_scores_rating_per_neighbourhood"),
        F.asc("neighbourhood_name"),
    ))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "snapshot_date", "rank", "neighbourhood_name",
        "weighted_avg_listing_per_host_per_neighbourhood",
        "weighted_avg_review_scores_rating_per_neighbourhood",
    )


def stay_period_mix_by_snapshot(eff: DataFrame, k: int = 10) -> DataFrame:
    """For every snapshot, short- and long-term shares per room type in its k leading neighbourhoods."""
    top = top_neighbourhoods_by_snapshot(eff, k).select("snapshot_date", "neighbourhood_name")
    # At most k names per snapshot.
    chosen = eff.join(F.broadcast(top), ["snapshot_date", "neighbourhood_name"], "left_semi")
    keys = ["snapshot_date", "neighbourhood_name", "room_type"]
    return _period_rows(_short_and_total(chosen, keys), keys, "stay_period_count_per_neighbourhood_and_room_type")


def short_term_share_trend(eff: DataFrame) -> DataFrame:
    """Per snapshot and room type, the share of effective listings let short-term."""
    g = _short_and_total(eff, ["snapshot_date", "room_type"])
    return g.select(
        "snapshot_date", "room_type",
        F.col("total").cast("bigint").alias("listings"),
        F.col("short").cast("bigint").alias("short_term"),
        percent_of(F.col("short"), F.col("total")).alias("short_term_proportion"),
    )


def neighbourhood_listing_growth(eff: DataFrame, dates: DataFrame) -> DataFrame:
    """Week-over-week change in effective listings per neighbourhood name.

    Each (snapshot, name) count is emitted twice, as "now" for its snapshot
    and as "previous" for the next one, and one aggregation adds them up, so
    the effective rows are computed once.
    """
    cal = snapshot_calendar(dates)
    counts = eff.groupBy("snapshot_date", "neighbourhood_name").agg(F.count(F.lit(1)).alias("n"))
    both = counts.join(F.broadcast(cal), "snapshot_date").select("neighbourhood_name", F.explode(F.array(
        F.struct(F.col("snapshot_date").alias("d"), F.col("n").alias("now"), F.lit(0).cast("bigint").alias("before")),
        F.struct(F.col("next_date").alias("d"), F.lit(0).cast("bigint").alias("now"), F.col("n").alias("before")),
    )).alias("r")).where(F.col("r.d").isNotNull())
    g = both.groupBy(F.col("r.d").alias("snapshot_date"), "neighbourhood_name").agg(
        F.sum("r.now").alias("now"), F.sum("r.before").alias("before"))
    # The calendar holds one row per snapshot date: its size is bounded by the number of weeks loaded.
    g = g.join(F.broadcast(cal.select("snapshot_date", "prev_date")), "snapshot_date")
    first = F.col("prev_date").isNull()
    now = F.col("now").cast("bigint")
    before = F.when(~first, F.col("before")).cast("bigint")
    return g.select("snapshot_date", "neighbourhood_name", now.alias("listings"), before.alias("previous_listings"),
                    (now - before).alias("change"))


def _staged_flags(staged: DataFrame) -> DataFrame:
    return staged.select("listing_id", F.col("host_id").alias("staged_host_id"), F.lit(True).alias("staged")).dropDuplicates(["listing_id"])


def new_and_dropped_listings(eff: DataFrame, staged: DataFrame, dates: DataFrame) -> DataFrame:
    """Per snapshot and name: brand-new, returning and dropped-out listings.

    One pass over each listing's snapshots (a window partitioned by listing):
    every effective row emits its arrival record and, when the listing is
    missing from the next snapshot, a departure record for that snapshot.
    """
    cal = snapshot_calendar(dates)
    w = Window.partitionBy("listing_id").orderBy("snapshot_date")
    e = (eff.select("listing_id", "snapshot_date", "neighbourhood_name")
         .join(_staged_flags(staged), "listing_id", "left")
         .join(F.broadcast(cal), "snapshot_date")
         .withColumn("seen_before", F.lag("snapshot_date").over(w))
         .withColumn("seen_after", F.lead("snapshot_date").over(w)))
    staged_flag = F.col("staged").isNotNull()
    later = F.col("prev_date").isNotNull()
    in_prev = F.coalesce(F.col("seen_before") == F.col("prev_date"), F.lit(False))
    new = later & F.col("seen_before").isNull() & ~staged_flag
    returning = later & ~in_prev & (F.col("seen_before").isNotNull() | staged_flag)
    dropped = F.col("next_date").isNotNull() & ~F.coalesce(F.col("seen_after") == F.col("next_date"), F.lit(False))
    records = e.select("neighbourhood_name", F.explode(F.array(
        F.struct(F.when(later, F.col("snapshot_date")).alias("d"), new.cast("int").alias("new"),
                 returning.cast("int").alias("ret"), F.lit(0).alias("drop")),
        F.struct(F.when(dropped, F.col("next_date")).alias("d"), F.lit(0).alias("new"), F.lit(0).alias("ret"),
                 F.lit(1).alias("drop")),
    )).alias("r")).where(F.col("r.d").isNotNull())
    g = records.groupBy(F.col("r.d").alias("snapshot_date"), "neighbourhood_name").agg(
        F.sum("r.new").cast("bigint").alias("new_listings"),
        F.sum("r.ret").cast("bigint").alias("returning_listings"),
        F.sum("r.drop").cast("bigint").alias("dropped_listings"),
    )
    return g.where((F.col("new_listings") + F.col("returning_listings") + F.col("dropped_listings")) > 0)


def snapshot_dates(raw: DataFrame) -> list[dt.date]:
    """The distinct snapshot dates, sorted (a handful of values; read from one column)."""
    return sorted(r[0] for r in raw.select("snapshot_date").distinct().collect() if r[0] is not None)


DIFF_COLUMNS = ("host_id", "minimum_nights", "neighbourhood_name", "review_scores_rating", "room_type")


def snapshot_diff(eff: DataFrame, d: dt.date, p: dt.date | None) -> DataFrame:
    """Per listing, what changed between snapshot ``p`` and ``d``: inserted, removed, updated or unchanged.

    The date filters reach the Parquet scan of the raw rows.
    """
    cur = eff.where(F.col("snapshot_date") == F.lit(d)).select(
        "listing_id", *[F.col(c).alias("d_" + c) for c in DIFF_COLUMNS], F.lit(True).alias("in_d"))
    if p is None:
        prev = cur.where(F.lit(False)).select(
            "listing_id", *[F.col("d_" + c).alias("p_" + c) for c in DIFF_COLUMNS], F.lit(True).alias("in_p"))
    else:
        prev = eff.where(F.col("snapshot_date") == F.lit(p)).select(
            "listing_id", *[F.col(c).alias("p_" + c) for c in DIFF_COLUMNS], F.lit(True).alias("in_p"))
    j = cur.join(prev, "listing_id", "full_outer")
    differs = [F.when(~F.col("d_" + c).eqNullSafe(F.col("p_" + c)), F.lit(c)) for c in DIFF_COLUMNS]
    changed = F.array_compact(F.array(*differs))
    both = F.col("in_d").isNotNull() & F.col("in_p").isNotNull()
    change = (F.when(F.col("in_p").isNull(), F.lit("inserted"))
              .when(F.col("in_d").isNull(), F.lit("removed"))
              .when(F.size(changed) > 0, F.lit("updated"))
              .otherwise(F.lit("unchanged")))
    return j.select(
        "listing_id", change.alias("change"),
        F.when(both, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )


def listings_changed_hands(eff: DataFrame, staged: DataFrame) -> DataFrame:
    """Every change of host of a listing across snapshots, starting from its staged host."""
    w = Window.partitionBy("listing_id").orderBy("snapshot_date")
    e = eff.select("listing_id", "snapshot_date", "host_id").join(_staged_flags(staged), "listing_id", "left")
    before = F.lag("host_id").over(w)
    e = e.withColumn("previous_host_id", F.when(before.isNull(), F.col("staged_host_id")).otherwise(before))
    return e.where(F.col("previous_host_id").isNotNull() & (F.col("previous_host_id") != F.col("host_id"))).select(
        "listing_id", "snapshot_date", "previous_host_id", "host_id"
    )


def listing_version_history(eff: DataFrame) -> DataFrame:
    """Slowly changing history: one row per version of a listing with its validity interval."""
    values = F.struct(*[F.col(c) for c in S.LISTING_VALUES])
    w = Window.partitionBy("listing_id").orderBy("snapshot_date")
    marked = eff.withColumn("vals", values).withColumn("prev_vals", F.lag("vals").over(w))
    starts = marked.where(F.col("prev_vals").isNull() | ~F.col("vals").eqNullSafe(F.col("prev_vals")))
    return starts.select(
        "listing_id",
        F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(w).alias("valid_to"),
        *S.LISTING_VALUES,
    )


def stay_period_conversions(eff: DataFrame) -> DataFrame:
    """Per snapshot, neighbourhood and room type: listings, and those that changed their stay period since last seen."""
    by_date = Window.partitionBy("listing_id").orderBy("snapshot_date")
    rows = eff.withColumn("short", F.col("minimum_nights") < S.SHORT_TERM_NIGHTS).withColumn(
        "was_short", F.lag("short").over(by_date))
    return rows.groupBy("snapshot_date", "neighbourhood_name", "room_type").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("short") & ~F.col("was_short")).alias("to_short_term"),
        F.count_if(~F.col("short") & F.col("was_short")).alias("to_long_term"))
