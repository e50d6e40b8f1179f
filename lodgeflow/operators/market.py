"""How listings are really let: posing long-term ones, and clusters of short-term homes.

Both read the landed rows directly, as review counts and places are not part of the stored tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.operators.cleaning import clean_listings
from lodgeflow.operators.history import effective_rows
from lodgeflow.schemas import SHORT_TERM_NIGHTS

EARTH_METRES = 6_371_000.0
DECIMAL = r"\A[+-]?(\d+([.]\d*)?|[.]\d+)\z"
METRES_PER_DEGREE = EARTH_METRES * 3.141592653589793 / 180


def disguised_short_term_listings(raw: DataFrame, threshold: int = SHORT_TERM_NIGHTS) -> DataFrame:
    """Listings offered long-term by now, and whether they gained more reviews than such stays can explain.

    A listing's run is its latest series of rows with ``threshold`` nights or more. Reviews gained since the run
    began are compared with the stays of the run's smallest minimum that fit between the two counts, and one more.
    """
    eff = effective_rows(clean_listings(raw, ("number_of_reviews",)), ("number_of_reviews",))
    # One row per listing and snapshot, so each window holds as many rows as there are snapshots.
    onwards = Window.partitionBy("listing_id").orderBy(F.desc("snapshot_date"))
    in_run = F.coalesce(F.col("minimum_nights") >= threshold, F.lit(False))
    run = eff.withColumn("broken", F.max(~in_run).over(onwards)).where("NOT broken")
    reviews = F.when(F.col("number_of_reviews").rlike(r"\A[0-9]{1,9}\z"), F.col("number_of_reviews").try_cast("bigint"))
    counted = F.when(reviews.isNotNull(), F.col("snapshot_date"))
    found = run.groupBy("listing_id").agg(
        F.max_by("neighbourhood_name", "snapshot_date").alias("neighbourhood_name"),
        F.min("snapshot_date").alias("long_term_since"), F.min("minimum_nights").alias("minimum_nights"),
        (F.max_by(reviews, counted) - F.min_by(reviews, counted)).alias("gained"),
        F.coalesce(F.date_diff(F.max(counted), F.min(counted)), F.lit(0)).alias("days"))
    return found.select(
        "listing_id", "neighbourhood_name", "long_term_since", "minimum_nights",
        F.greatest(F.coalesce("gained", F.lit(0)), F.lit(0)).cast("bigint").alias("reviews_gained"),
        F.expr("1 + days div minimum_nights").alias("possible_stays")
    ).withColumn("disguised", F.col("reviews_gained") > F.col("possible_stays"))


def _degrees(name: str, most: int) -> Column:
    value = F.when(F.col(name).rlike(DECIMAL), F.col(name).try_cast("double"))
    return F.when(F.abs(value) <= most, value)


def short_term_homes_nearby(raw: DataFrame, d: dt.date | None = None, radius: float = 200.0) -> DataFrame:
    """Per listing of snapshot ``d`` (default the latest) the short-term entire homes within ``radius`` metres.

    ``homes_across_border`` counts those in another neighbourhood. Listings without a place have NULL for both.

    Places fall into cells at least as wide as the radius, so a listing meets only the homes of its own and the
    neighbouring cells. Equal places and neighbourhoods are counted first, so a tower full of listings is one row.
    """
    d = d or raw.agg(F.max("snapshot_date")).first()[0]
    rows = raw.where(F.col("snapshot_date") == F.lit(d))
    eff = effective_rows(clean_listings(rows, ("latitude", "longitude")), ("latitude", "longitude"))
    home = (F.col("room_type") == "Entire home/apt") & (F.col("minimum_nights") < SHORT_TERM_NIGHTS)
    listings = eff.select("listing_id", "neighbourhood_name", home.alias("home"),
                          _degrees("latitude", 90).alias("lat"), _degrees("longitude", 180).alias("lon"))
    # -0.0 and 0.0 are one place, and so are both names of the 180th meridian.
    listings = listings.withColumn("lon", F.when(F.col("lat").isNotNull(), F.when(
        F.col("lon") == -180, 180.0).otherwise(F.col("lon") + 0.0))).withColumn(
        "lat", F.when(F.col("lon").isNotNull(), F.col("lat") + 0.0))

    places = listings.where("lat IS NOT NULL").groupBy("lat", "lon", "neighbourhood_name").agg(
        F.count_if("home").alias("homes"))
    # Rows of cells a little taller than the radius. Cells of a row are as wide as the radius is where the
    # row and its neighbours lie nearest to a pole; there, a row may be a single cell.
    height = radius * 1.001 / METRES_PER_DEGREE
    row = F.floor((F.col("lat") + 90) / height)

    def columns(of_row: Column) -> Column:
        farthest = F.least(F.greatest(F.abs((of_row - 1) * height - 90), F.abs((of_row + 2) * height - 90)), F.lit(90.0))
        return F.greatest(F.floor(360 * F.cos(F.radians(farthest)) / height / 1.01), F.lit(1))

    def column(n: Column) -> Column:
        return F.least(F.floor((F.col("lon") + 180) / 360 * n), n - 1)

    steps = F.array(*[F.lit(x) for x in (-1, 0, 1)])
    seekers = places.withColumn("row", F.explode(F.transform(steps, lambda s: row + s))).withColumn("n", columns(F.col("row")))
    seekers = seekers.withColumn("column", F.explode(F.array_distinct(F.transform(
        steps, lambda s: F.pmod(column(F.col("n")) + s, F.col("n"))))))
    homes = places.where("homes > 0").withColumn("row", row).withColumn("n", columns(F.col("row"))).select(
        "row", column(F.col("n")).alias("column"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"),
        F.col("neighbourhood_name").alias("name2"), F.col("homes").alias("homes2"))
    half = [F.sin(F.radians(F.col(a) - F.col(b)) / 2) for a, b in (("lat2", "lat"), ("lon2", "lon"))]
    across = half[0] * half[0] + F.cos(F.radians("lat")) * F.cos(F.radians("lat2")) * half[1] * half[1]
    near = 2 * EARTH_METRES * F.asin(F.sqrt(F.least(across, F.lit(1.0)))) <= radius
    other = ~F.col("name2").eqNullSafe(F.col("neighbourhood_name"))
    found = seekers.join(homes, ["row", "column"]).where(near).groupBy("lat", "lon", "neighbourhood_name").agg(
        F.sum("homes2").alias("nearby"), F.sum(F.when(other, F.col("homes2")).otherwise(0)).alias("across"))
    has_place = F.col("lat").isNotNull()
    return listings.join(found, ["lat", "lon", "neighbourhood_name"], "left").select(
        "listing_id", "neighbourhood_name",
        F.when(has_place, F.coalesce("nearby", F.lit(0)) - F.col("home").cast("bigint")).alias("homes_nearby"),
        F.when(has_place, F.coalesce("across", F.lit(0))).alias("homes_across_border"))
