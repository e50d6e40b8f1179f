"""Which hosts left the public files, which published tokens those files give away, and figures that anyone may see."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.values import stay_period


def departed_hosts(real_hosts: DataFrame, raw: DataFrame) -> DataFrame:
    """Stored host ids that no landed row names any more."""
    seen = raw.select(F.col("host_id").try_cast("bigint").alias("host_id")).distinct()
    return real_hosts.select("host_id").join(seen, "host_id", "left_anti")


def host_reidentification_audit(fact: DataFrame, raw: DataFrame, host_tokens: DataFrame) -> DataFrame:
    """Per published token, whether the listing ids of the public files lead to the host behind it.

    The guess is the host linked to most of the token's listings, if there is only one such. The token
    map serves to check the guess; no real host id is returned.
    """
    links = raw.select(F.col("id").try_cast("bigint").alias("listing_id"),
                       F.col("host_id").try_cast("bigint").alias("linked_host")).dropna().distinct()
    listings = fact.groupBy("pseudo_host_id").agg(F.count(F.lit(1)).alias("listings"))
    candidates = fact.select("pseudo_host_id", "listing_id").join(links, "listing_id", "left").groupBy(
        "pseudo_host_id", "linked_host").agg(F.count(F.lit(1)).alias("n"))
    # Ties for first place show as two different winners when ties are broken both ways.
    high = F.max_by("linked_host", F.when(F.col("linked_host").isNotNull(), F.struct("n", "linked_host")))
    low = F.max_by("linked_host", F.when(F.col("linked_host").isNotNull(), F.struct("n", -F.col("linked_host"))))
    guesses = candidates.groupBy("pseudo_host_id").agg(
        F.count("linked_host").alias("candidate_hosts"),
        F.coalesce(F.sum(F.when(F.col("linked_host").isNull(), F.col("n"))), F.lit(0)).alias("unlinked"),
        high.alias("high"), low.alias("low"))
    known = host_tokens.select("pseudo_host_id", "host_id")
    return listings.join(guesses, "pseudo_host_id").join(known, "pseudo_host_id", "left").select(
        "pseudo_host_id", "listings", (F.col("listings") - F.col("unlinked")).alias("linked_listings"), "candidate_hosts",
        F.coalesce((F.col("high") == F.col("low")) & (F.col("high") == F.col("host_id")), F.lit(False)).alias("exposed"))


def anonymous_listing_release(fact: DataFrame, dim: DataFrame, k: int = 5) -> DataFrame:
    """Counts of listings and hosts by description, where no description fits fewer than ``k`` hosts.

    Descriptions lose detail until enough hosts share them: first the rating, then the neighbourhood. Listings
    that stay too rare even so are withheld. A missing value is a value like any other.
    """
    columns = ["neighbourhood_id", "room_type", "stay_period", "rating_band"]
    # One row per description and host: a host with many listings counts once, before any larger shuffle.
    rest = fact.withColumn("stay_period", stay_period(F.col("minimum_nights"))).withColumn(
        "rating_band", F.floor("review_scores_rating").cast("int")).groupBy(*columns, "pseudo_host_id").agg(
        F.count(F.lit(1)).alias("n"))
    releases = []
    for detail, kept in enumerate((columns, columns[:3], columns[1:3]), start=1):
        groups = rest.groupBy(*kept).agg(F.sum("n").alias("listings"), F.count_distinct("pseudo_host_id").alias("hosts"))
        shown = [F.col(c) if c in kept else F.lit(None).cast(rest.schema[c].dataType).alias(c) for c in columns]
        releases.append(groups.where(F.col("hosts") >= k).select(F.lit(detail).alias("detail"), *shown, "listings", "hosts"))
        rare = groups.where(F.col("hosts") < k).select(*[F.col(c).alias(f"{c}_") for c in kept])
        same = [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in kept]
        rest = rest.join(rare, reduce(lambda a, b: a & b, same), "left_semi")
    released = reduce(DataFrame.unionByName, releases)
    return released.join(dim.select("neighbourhood_id", "neighbourhood_name"), "neighbourhood_id", "left").select(
        "detail", "neighbourhood_id", "neighbourhood_name", *columns[1:], "listings", "hosts")
