"""Reports over the published fact table.

The four core reports answer one question: in the ten leading
neighbourhoods, what share of each room type is let short-term? All
decimals are exact (see ``lodgeflow.functions.exact``).

Distinct host counts are computed as a two-level aggregation: first per
``(group, host)`` with map-side partial aggregation, so a hot host or hot
neighbourhood collapses before the shuffle, then per group. Grand totals
of per-neighbourhood results come from a window over the grouped rows (their
number is bounded by the neighbourhoods); totals over unboundedly many
groups use a one-row aggregate joined back by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow import schemas as S
from lodgeflow.functions.exact import mean_of_cents, percent_of, round_div, weighted_share
from lodgeflow.functions.values import stay_period


def with_grand_total(df: DataFrame, col: str, name: str) -> DataFrame:
    """Adds the sum of ``col`` over all rows of a grouped result as ``name``.

    Only for results with one row per neighbourhood or room type, whose number
    is bounded by the city's neighbourhoods: the window reads the grouped rows
    once, in one task, without scanning the fact again.
    """
    return df.withColumn(name, F.sum(col).over(Window.partitionBy()).cast("bigint"))


def with_broadcast_total(df: DataFrame, col: str, name: str) -> DataFrame:
    """Adds the sum of ``col`` over all rows as ``name`` via a one-row aggregate joined by broadcast.

    For results with unboundedly many rows (per host, per listing): the total
    is a single row, so broadcasting it is always safe.
    """
    total = df.agg(F.coalesce(F.sum(col), F.lit(0)).cast("bigint").alias(name))
    return df.crossJoin(F.broadcast(total))


def group_metrics(fact: DataFrame, keys: list[str], host: str = "pseudo_host_id",
                  rating: str = "review_scores_rating", listing: str = "listing_id") -> DataFrame:
    """Per group: n (non-null listings), h (distinct non-null hosts) and s (exact rating sum)."""
    per_host = fact.groupBy(*keys, host).agg(
        F.count(listing).alias("n"), F.sum(rating).alias("s")
    )
    return per_host.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("n"),
        F.count(host).cast("bigint").alias("h"),
        F.sum("s").cast("decimal(14,2)").alias("s"),
    )


def host_concentration(fact: DataFrame) -> DataFrame:
    """Per neighbourhood: listings, distinct hosts, listings per host and its share-weighted form."""
    m = with_grand_total(group_metrics(fact, ["neighbourhood_id"]), "n", "total_n")
    avg = round_div(F.col("n"), F.col("h"))
    return m.select(
        "neighbourhood_id",
        F.col("n").alias("listing_per_neighbourhood"),
        F.col("h").alias("host_per_neighbourhood"),
        avg.alias("avg_listing_per_host_per_neighbourhood"),
        F.col("total_n").alias("total_listings"),
    ).withColumn(
        "weighted_avg_listing_per_host_per_neighbourhood",
        weighted_share(F.col("avg_listing_per_host_per_neighbourhood"), F.col("listing_per_neighbourhood"),
                       F.col("total_listings")),
    )


def _rating_columns(n: Column, s: Column, total: Column) -> list[Column]:
    avg = mean_of_cents(s, n)
    return [avg.alias("avg"), weighted_share(avg, n, total).alias("weighted")]


def weighted_rating(fact: DataFrame) -> DataFrame:
    """Per neighbourhood: listings, rating sum, mean rating and its share-weighted form, by mean."""
    m = with_grand_total(
        fact.groupBy("neighbourhood_id").agg(
            F.count("listing_id").alias("n"), F.sum("review_scores_rating").cast("decimal(14,2)").alias("s")
        ),
        "n", "total_n",
    )
    return m.select(
        "neighbourhood_id",
        F.col("n").alias("listing_per_neighbourhood"),
        F.col("s").alias("total_review_scores_rating_per_neighbourhood"),
        *_rating_columns(F.col("n"), F.col("s"), F.col("total_n")),
        F.col("total_n").alias("total_listings"),
    ).select(
        "neighbourhood_id", "listing_per_neighbourhood", "total_review_scores_rating_per_neighbourhood",
        F.col("avg").alias("avg_review_scores_rating_per_neighbourhood"), "total_listings",
        F.col("weighted").alias("weighted_avg_review_scores_rating_per_neighbourhood"),
    ).orderBy(F.desc_nulls_first("avg_review_scores_rating_per_neighbourhood"), F.asc("neighbourhood_id"))


def neighbourhood_scores(fact: DataFrame) -> DataFrame:
    """Both weighted measures per neighbourhood from one fused aggregation over the fact."""
    m = with_grand_total(group_metrics(fact, ["neighbourhood_id"]), "n", "total_n")
    avg_lph = round_div(F.col("n"), F.col("h"))
    avg_rating = mean_of_cents(F.col("s"), F.col("n"))
    return m.select(
        "neighbourhood_id",
        weighted_share(avg_lph, F.col("n"), F.col("total_n")).alias("weighted_avg_listing_per_host_per_neighbourhood"),
        weighted_share(avg_rating, F.col("n"), F.col("total_n")).alias("weighted_avg_review_scores_rating_per_neighbourhood"),
    )


def top_order() -> list[Column]:
    """Weighted listings per host, then weighted rating (both descending, NULL first), then id."""
    return [
        F.desc_nulls_first("weighted_avg_listing_per_host_per_neighbourhood"),
        F.desc_nulls_first("weighted_avg_review_scores_rating_per_neighbourhood"),
        F.asc("neighbourhood_id"),
    ]


def top_neighbourhoods(fact: DataFrame, dim: DataFrame, k: int = 10) -> DataFrame:
    """The k leading neighbourhoods by weighted listings per host; weighted rating breaks ties.

    Only ids with a dimension row rank; totals still count every fact row.
    Planned as a top-k (``TakeOrderedAndProject``), so no global sort.
    """
    scores = neighbourhood_scores(fact).join(dim.select("neighbourhood_id", "neighbourhood_name"),
                                             "neighbourhood_id", "inner")
    return scores.orderBy(*top_order()).limit(k).select(
        "neighbourhood_name", "neighbourhood_id",
        "weighted_avg_listing_per_host_per_neighbourhood",
        "weighted_avg_review_scores_rating_per_neighbourhood",
    )


def _period_rows(grouped: DataFrame, keys: list[str], total_name: str) -> DataFrame:
    """Turns per-group (short, total) counts into one row per stay period having rows."""
    periods = F.explode(F.array(
        F.struct(F.lit(S.SHORT_TERM).alias("stay_period"), F.col("short").alias("cnt")),
        F.struct(F.lit(S.LONG_TERM).alias("stay_period"), (F.col("total") - F.col("short")).alias("cnt")),
    ))
    return grouped.select(*keys, "total", periods.alias("p")).where(F.col("p.cnt") > 0).select(
        *keys,
        F.col("p.stay_period").alias("stay_period"),
        F.col("p.cnt").cast("bigint").alias("stay_period_count"),
        F.col("total").cast("bigint").alias(total_name),
        percent_of(F.col("p.cnt"), F.col("total")).alias("stay_period_proportion"),
    )


def _short_and_total(df: DataFrame, keys: list[str]) -> DataFrame:
    short = stay_period(F.col("minimum_nights")) == S.SHORT_TERM
    return df.groupBy(*keys).agg(F.count_if(short).alias("short"), F.count(F.lit(1)).alias("total"))


def stay_period_mix(fact: DataFrame, dim: DataFrame, ids: DataFrame | list[int] | None = None) -> DataFrame:
    """Short- and long-term counts and percentages per room type in the chosen neighbourhoods.

    ``ids`` defaults to the ids of ``top_neighbourhoods``; a list or a
    one-column DataFrame of ids is also accepted.
    """
    if ids is None:
        ids = top_neighbourhoods(fact, dim).select("neighbourhood_id")
        chosen = fact.join(F.broadcast(ids), "neighbourhood_id", "left_semi")
    elif isinstance(ids, DataFrame):
        chosen = fact.join(ids.select("neighbourhood_id").distinct(), "neighbourhood_id", "left_semi")
    else:
        chosen = fact.where(F.col("neighbourhood_id").isin(list(ids)))
    keys = ["neighbourhood_id", "room_type"]
    rows = _period_rows(_short_and_total(chosen, keys), keys, "stay_period_count_per_neighbourhood_and_room_type")
    return rows.join(dim.select("neighbourhood_id", "neighbourhood_name"), "neighbourhood_id", "left").select(
        "neighbourhood_name", "neighbourhood_id", "room_type", "stay_period", "stay_period_count",
        "stay_period_count_per_neighbourhood_and_room_type", "stay_period_proportion",
    )


def city_stay_period_mix(fact: DataFrame) -> DataFrame:
    """City-wide short- and long-term counts and percentages per room type."""
    return _period_rows(_short_and_total(fact, ["room_type"]), ["room_type"], "room_type_total").select(
        "room_type", "stay_period", "stay_period_count", "room_type_total", "stay_period_proportion"
    )


def room_type_mix(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per neighbourhood, how listings split across room types, as counts and exact percentages."""
    counts = fact.groupBy("neighbourhood_id", "room_type").agg(F.count(F.lit(1)).alias("listing_count"))
    # Grouped rows per neighbourhood are bounded by the number of room types.
    total = F.sum("listing_count").over(Window.partitionBy("neighbourhood_id"))
    shares = counts.withColumn("neighbourhood_total", total.cast("bigint")).withColumn(
        "room_type_share", percent_of(F.col("listing_count"), F.col("neighbourhood_total"))
    )
    return shares.join(dim.select("neighbourhood_id", "neighbourhood_name"), "neighbourhood_id", "left").select(
        "neighbourhood_name", "neighbourhood_id", "room_type",
        F.col("listing_count").cast("bigint").alias("listing_count"), "neighbourhood_total", "room_type_share",
    )


def rating_by_room_type(fact: DataFrame) -> DataFrame:
    """Per room type: listings, rating sum, mean rating and its share-weighted form."""
    m = with_grand_total(
        fact.groupBy("room_type").agg(
            F.count("listing_id").alias("n"), F.sum("review_scores_rating").cast("decimal(14,2)").alias("s")
        ),
        "n", "total_n",
    )
    return m.select(
        "room_type",
        F.col("n").alias("listing_count"),
        F.col("s").alias("rating_sum"),
        *_rating_columns(F.col("n"), F.col("s"), F.col("total_n")),
        F.col("total_n").alias("total_listings"),
    ).select("room_type", "listing_count", "rating_sum", F.col("avg").alias("avg_rating"), "total_listings",
             F.col("weighted").alias("weighted_avg_rating"))


def _host_neighbourhood_counts(fact: DataFrame) -> DataFrame:
    """Per (host, neighbourhood): rows, entire homes and short stays; partial-aggregated map-side."""
    return fact.groupBy("pseudo_host_id", "neighbourhood_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("room_type") == "Entire home/apt").alias("entire"),
        F.count_if(F.col("minimum_nights") < S.SHORT_TERM_NIGHTS).alias("short"),
    )


def host_portfolio(fact: DataFrame) -> DataFrame:
    """Per pseudonymous host: listings, neighbourhoods covered, entire homes and short-term listings."""
    return _host_neighbourhood_counts(fact).groupBy("pseudo_host_id").agg(
        F.sum("rows").cast("bigint").alias("listing_count"),
        F.count("neighbourhood_id").cast("bigint").alias("neighbourhood_count"),
        F.sum("entire").cast("bigint").alias("entire_home_count"),
        F.sum("short").cast("bigint").alias("short_term_count"),
    )


def top_hosts(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k pseudonymous hosts with the most listings, ranked 1 to k."""
    order = [F.desc("listing_count"), F.desc("neighbourhood_count"), F.asc("pseudo_host_id")]
    top = host_portfolio(fact).select("pseudo_host_id", "listing_count", "neighbourhood_count").orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "pseudo_host_id", "listing_count", "neighbourhood_count",
    )


def multi_neighbourhood_hosts(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Hosts whose listings lie in two or more neighbourhoods, with the overcount this causes."""
    pairs = _host_neighbourhood_counts(fact)
    named = pairs.join(dim.select("neighbourhood_id", "neighbourhood_name"), "neighbourhood_id", "left")
    per_host = named.groupBy("pseudo_host_id").agg(
        F.count("neighbourhood_id").cast("bigint").alias("neighbourhood_count"),
        F.sum("rows").cast("bigint").alias("listing_count"),
        # One name per neighbourhood of the host: bounded by the dimension's size.
        F.array_sort(F.collect_list("neighbourhood_name")).alias("neighbourhood_names"),
    )
    return per_host.where(F.col("neighbourhood_count") >= 2).select(
        "pseudo_host_id", "neighbourhood_count", "listing_count", "neighbourhood_names",
        (F.col("neighbourhood_count") - 1).alias("extra_host_counts"),
    )


def commercial_host_share(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per neighbourhood, the share of listings held by hosts with several listings city-wide.

    A host's city-wide count is summed over its (host, neighbourhood) groups,
    whose number per host is bounded by the neighbourhoods, so the big fact
    is never joined back.
    """
    pairs = _host_neighbourhood_counts(fact)
    host_rows = F.sum("rows").over(Window.partitionBy("pseudo_host_id"))
    flagged = pairs.withColumn("multi", F.col("pseudo_host_id").isNotNull() & (host_rows >= 2))
    per_nb = flagged.groupBy("neighbourhood_id").agg(
        F.sum("rows").cast("bigint").alias("listings"),
        F.coalesce(F.sum(F.when(F.col("multi"), F.col("rows"))), F.lit(0)).cast("bigint").alias("multi_listing"),
        F.coalesce(F.sum(F.when(F.col("multi"), F.col("short"))), F.lit(0)).cast("bigint").alias("short_term_multi_listing"),
    )
    return per_nb.join(dim.select("neighbourhood_id", "neighbourhood_name"), "neighbourhood_id", "left").select(
        "neighbourhood_name", "neighbourhood_id", "listings", "multi_listing",
        percent_of(F.col("multi_listing"), F.col("listings")).alias("multi_listing_share"),
        "short_term_multi_listing",
    )


def approx_host_concentration(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Host concentration with HyperLogLog++ distinct host estimates, for very large facts."""
    m = with_grand_total(
        fact.groupBy("neighbourhood_id").agg(
            F.count("listing_id").alias("n"),
            F.approx_count_distinct("pseudo_host_id", rsd).cast("bigint").alias("host_estimate"),
        ),
        "n", "total_n",
    )
    avg = F.col("n").cast("double") / F.col("host_estimate").cast("double")
    return m.select(
        "neighbourhood_id",
        F.col("n").cast("bigint").alias("listing_per_neighbourhood"),
        "host_estimate",
        F.when(F.col("host_estimate") > 0, avg).alias("avg_listing_per_host"),
        F.col("total_n").alias("total_listings"),
        F.when(F.col("host_estimate") > 0, avg * F.col("n") / F.col("total_n")).alias("weighted_avg_listing_per_host"),
    )
