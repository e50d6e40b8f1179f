"""Per-snapshot figures from raw fields that the load itself does not keep: prices, licences, superhosts.

The fields travel with the clean row they belong to, so no row is joined back to the raw table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.exact import percent_of, round_div
from lodgeflow.functions.values import is_present
from lodgeflow.operators.cleaning import clean_listings
from lodgeflow.operators.history import effective_rows

PRICE = r"\A[$](\d+|\d{1,3}(,\d{3})+)([.]\d{2})?\z"


def price_by_room_type_by_snapshot(raw: DataFrame) -> DataFrame:
    """Exact mean and median nightly price per snapshot and room type; other text than a price counts as none."""
    eff = effective_rows(clean_listings(raw, ("price",)), ("price",))
    dollars = F.when(F.col("price").rlike(PRICE), F.regexp_replace("price", "[$,]", ""))
    cents = (dollars.try_cast("decimal(30,2)") * 100).cast("decimal(30,0)")
    # One row per distinct price, so the running count is short however many listings there are.
    prices = eff.groupBy("snapshot_date", "room_type", cents.alias("cents")).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("snapshot_date", "room_type")
    priced = F.when(F.col("cents").isNotNull(), F.col("n")).otherwise(0)
    counted = prices.withColumn("priced", F.sum(priced).over(group)).withColumn(
        "upto", F.sum(priced).over(group.orderBy(F.col("cents").asc_nulls_first())))

    def at(place: str) -> Column:
        return F.min(F.when(F.col("upto") >= F.expr(place), F.col("cents")))

    sums = counted.groupBy("snapshot_date", "room_type").agg(
        F.sum("n").alias("listings"), F.first("priced").alias("priced_listings"),
        F.sum((F.col("cents") * F.col("n")).cast("decimal(38,0)")).alias("total"),
        at("(priced + 1) div 2").alias("low"), at("priced div 2 + 1").alias("high"))
    return sums.select(
        "snapshot_date", "room_type", "listings", "priced_listings",
        round_div(F.col("total"), F.col("priced_listings"), 5, 2).alias("mean_price"),
        round_div(F.col("low") + F.col("high"), F.lit(2), 5, 2).alias("median_price"))


def license_coverage(raw: DataFrame) -> DataFrame:
    """Per neighbourhood the share of listings whose latest clean row has a licence code."""
    clean = clean_listings(raw, ("license",))
    licensed = is_present(F.col("license")) & F.col("license").rlike(r"(?U)\S")
    last = clean.groupBy("listing_id").agg(F.max_by(
        F.struct("neighbourhood_name", F.coalesce(licensed, F.lit(False)).alias("licensed")),
        F.struct("snapshot_date", "source_line", "source_file")).alias("v"))
    counts = last.groupBy("v.neighbourhood_name").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if("v.licensed").alias("licensed_listings"))
    return counts.withColumn("licensed_share", percent_of(F.col("licensed_listings"), F.col("listings")))


def superhost_share(raw: DataFrame) -> DataFrame:
    """Per snapshot and neighbourhood the share of listings held by superhosts."""
    eff = effective_rows(clean_listings(raw, ("host_is_superhost",)), ("host_is_superhost",))
    counts = eff.groupBy("snapshot_date", "neighbourhood_name").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.coalesce(F.col("host_is_superhost") == "t", F.lit(False))).alias("superhost_listings"))
    return counts.withColumn("superhost_share", percent_of(F.col("superhost_listings"), F.col("listings")))


def host_churn_by_neighbourhood(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Per snapshot and neighbourhood: listings, those whose host changed since they were last seen, and new ones."""
    by_date = Window.partitionBy("listing_id").orderBy("snapshot_date")
    known = staged.select("listing_id", F.struct(F.col("host_id").alias("host")).alias("staged"))
    rows = effective_rows(clean_listings(raw)).join(known, "listing_id", "left").withColumn(
        "earlier", F.lag("host_id").over(by_date))
    before = F.coalesce("earlier", "staged.host")
    return rows.withColumn("changed", F.coalesce(before != F.col("host_id"), F.lit(False))).withColumn(
        "new", F.col("earlier").isNull() & F.col("staged").isNull()).groupBy("snapshot_date", "neighbourhood_name").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if("changed").alias("changed_host"),
        F.count_if("new").alias("new_listings"))
