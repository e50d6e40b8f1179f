"""Extracting and cleaning raw snapshot rows.

The rules run per landed file, in this order: (1) drop rows with any of the
six loaded fields missing; (2) type the fields, failing on text that is not
a number; (3) of rows equal in all six typed values keep the lowest
``source_line``; (4) keep the four accepted room types, compared exactly;
(5) drop zero nights and ratings outside 1 to 5 before rounding. The rating
is rounded half-up to two places only at the end.

Rules 3 to 5 depend only on the typed values, so filtering before the
de-duplicating aggregation gives the same survivors with a smaller shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow import schemas as S
from lodgeflow.functions.exact import round_div
from lodgeflow.functions.values import all_present, is_present, present_or_null

TYPED_KEY = ("listing_id", "host_id", "neighbourhood_name", "room_type", "minimum_nights", "rating_exact")


def extract_listings(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The six loaded fields, untouched, with the row's file position and any ``extra`` columns.

    Columns are bound by name; a missing required column is an error.
    """
    needed = [*S.RAW_FIELDS, *S.POSITION_FIELDS, *extra]
    absent = [c for c in needed if c not in raw.columns]
    if absent:
        raise ValueError(f"snapshot rows lack required columns: {absent}")
    return raw.select(
        *[F.col(c).cast("string").alias(c) for c in S.RAW_FIELDS],
        F.col("snapshot_date").cast("date").alias("snapshot_date"),
        F.col("source_file").cast("string").alias("source_file"),
        F.col("source_line").cast("bigint").alias("source_line"),
        *extra,
    )


def parse_typed(df: DataFrame, types: dict[str, str], na_tokens=S.MISSING_TOKENS) -> DataFrame:
    """Turns missing-value tokens into NULL and casts text columns to the given types.

    Casting runs under ANSI rules, so present text that is not a number fails
    the job instead of silently becoming NULL. Other columns pass through.
    """
    return df.select(*[
        F.when(~(F.col(c).isNull() | F.col(c).isin(*na_tokens)), F.col(c)).cast(types[c]).alias(c)
        if c in types else F.col(c)
        for c in df.columns
    ])


LISTING_TYPES = {
    "id": "bigint",
    "host_id": "bigint",
    "neighbourhood_cleansed": "string",
    "room_type": "string",
    "minimum_nights": "int",
    "review_scores_rating": "decimal(38,18)",
}
TYPED_NAMES = dict(zip(S.RAW_FIELDS, ("listing_id", "host_id", "neighbourhood_name", "room_type", "minimum_nights",
                                      "rating_exact")))


def _number(text: Column, raw: str) -> Column:
    """The typed value; text that is no number fails the job, whatever the session's ANSI setting."""
    value = text.try_cast(LISTING_TYPES[raw])
    error = F.raise_error(F.concat(F.lit(f"{raw} is not a number: "), text)).cast(LISTING_TYPES[raw])
    return F.when(text.isNull() | value.isNotNull(), value).otherwise(error)


def valid_rows(extracted: DataFrame, extra: tuple[str, ...] = (), rating_optional: bool = False) -> DataFrame:
    """Typed rows that pass all rules but the one on duplicates.

    Types are checked before rooms and ranges, so junk numbers fail the job also in rows that a later rule
    would drop. The decision is a generator that gives one row or none: a filter would be moved below the
    projection, and every number would be cast twice.
    """
    optional = ["review_scores_rating"] if rating_optional else []
    numbers = [raw for raw, kind in LISTING_TYPES.items() if kind != "string"]
    typed = extracted.where(all_present([c for c in S.RAW_FIELDS if c not in optional])).select(
        *[present_or_null(F.col(raw)).try_cast(LISTING_TYPES[raw]).alias(TYPED_NAMES[raw]) for raw in S.RAW_FIELDS],
        *S.POSITION_FIELDS, *extra, F.struct(*numbers).alias("texts"))
    junk = reduce(lambda a, b: a | b, [
        F.col(TYPED_NAMES[raw]).isNull() & (is_present(F.col(f"texts.{raw}")) if raw in optional else F.lit(True)) for raw in numbers])
    shown = F.concat_ws(", ", *[f"texts.{raw}" for raw in numbers])
    rating = F.coalesce("rating_exact", F.lit(1)) if rating_optional else F.col("rating_exact")
    valid = F.when(junk, F.raise_error(F.concat(
        F.lit(f"not a number in one of {', '.join(numbers)}: "), shown)).cast("boolean")).otherwise(
        accepted_room(F.col("room_type")) & in_range(F.col("minimum_nights"), rating))
    return typed.select("*", F.explode(F.when(valid, F.array(F.lit(1))))).select(*TYPED_KEY, *S.POSITION_FIELDS, *extra)


def typed_columns(guard: Column | None = None) -> list[Column]:
    """Typed versions of the six raw fields; NULL where missing or where ``guard`` is false.

    Present text that is not a number fails the job.
    """

    def typed(raw: str) -> Column:
        c = present_or_null(F.col(raw))
        if guard is not None:
            c = F.when(guard, c)
        return (c if LISTING_TYPES[raw] == "string" else _number(c, raw)).alias(TYPED_NAMES[raw])

    return [typed(raw) for raw in S.RAW_FIELDS]


def type_listings(extracted: DataFrame) -> DataFrame:
    """Rows with all six fields present, typed (rule 1 and 2)."""
    return extracted.where(all_present(S.RAW_FIELDS)).select(*typed_columns(), *S.POSITION_FIELDS)


def accepted_room(c: Column) -> Column:
    return c.isin(*S.ROOM_TYPES)


def in_range(nights: Column, rating_exact: Column) -> Column:
    return (nights != 0) & (rating_exact >= 1) & (rating_exact <= 5)


def rounded_rating(rating_exact: Column) -> Column:
    """Half-up rounding to the stored ``decimal(4,2)``."""
    return rating_exact.cast(S.RATING)


def clean_listings(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid typed listing rows, one per surviving raw row, keyed by file position.

    ``extra`` raw columns come along, as the surviving row has them.
    """
    # One hash partitioning on listing_id serves this de-duplication and every later grouping or
    # window keyed by listing (effective rows, version history, hand-overs) without another shuffle.
    valid = valid_rows(extract_listings(raw, extra), extra).repartition("listing_id")
    kept = valid.groupBy("source_file", "snapshot_date", *TYPED_KEY).agg(
        F.min("source_line").alias("source_line"), *[F.min_by(c, "source_line").alias(c) for c in extra]
    )
    return kept.select(
        "listing_id", "host_id", "neighbourhood_name", "room_type", "minimum_nights",
        rounded_rating(F.col("rating_exact")).alias("review_scores_rating"),
        "snapshot_date", "source_file", "source_line", *extra,
    )


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Per landed file, rows surviving each rule in turn.

    One shuffle on the typed tuple (with map-side partial counts) collapses
    duplicates; a second, tiny aggregation sums per file.
    """
    ex = extract_listings(raw)
    ok = all_present(S.RAW_FIELDS)
    tuples = ex.select(
        "source_file", "snapshot_date", ok.alias("present"), *typed_columns(guard=ok)
    ).groupBy("source_file", "snapshot_date", "present", *TYPED_KEY).agg(F.count(F.lit(1)).alias("n"))
    room_ok = F.col("present") & accepted_room(F.col("room_type"))
    range_ok = room_ok & in_range(F.col("minimum_nights"), F.col("rating_exact"))
    return tuples.groupBy("source_file", "snapshot_date").agg(
        F.sum("n").alias("rows_in"),
        F.coalesce(F.sum(F.when(F.col("present"), F.col("n"))), F.lit(0)).cast("bigint").alias("after_missing"),
        F.count_if(F.col("present")).alias("after_duplicates"),
        F.count_if(room_ok).alias("after_room_type"),
        F.count_if(range_ok).alias("after_ranges"),
    ).select(
        "source_file", "snapshot_date", F.col("rows_in").cast("bigint").alias("rows_in"),
        "after_missing", "after_duplicates", "after_room_type", "after_ranges",
    )


def quarantine_rejected_rows(raw: DataFrame) -> DataFrame:
    """Every raw row cleaning drops, with the first rule it fails.

    Reasons, in rule order: missing_value, duplicate, room_type, zero_nights,
    rating_range. Exact copies of one file position are reported once.
    """
    ex = extract_listings(raw)
    ok = all_present(S.RAW_FIELDS)
    typed = [c.alias("t_" + name) for c, name in zip(typed_columns(guard=ok), TYPED_KEY)]
    key = ["t_" + name for name in TYPED_KEY]
    rows = ex.select(*S.RAW_FIELDS, *S.POSITION_FIELDS, ok.alias("present"), *typed)
    # One shuffle and sort finds the first of equal rows and repeated positions. Rows with a missing
    # value have no typed values, so each gets its own line as key instead of all sharing one.
    equal = Window.partitionBy("source_file", F.when(~F.col("present"), F.col("source_line")), *key).orderBy("source_line")
    judged = rows.withColumn("first_line", F.min("source_line").over(equal)).withColumn(
        "copy", F.coalesce(F.lag("source_line").over(equal) == F.col("source_line"), F.lit(False)))
    rating = F.col("t_rating_exact")
    reason = (
        F.when(~F.col("present"), F.lit("missing_value"))
        .when(F.col("source_line") > F.col("first_line"), F.lit("duplicate"))
        .when(~accepted_room(F.col("t_room_type")), F.lit("room_type"))
        .when(F.col("t_minimum_nights") == 0, F.lit("zero_nights"))
        .when((rating < 1) | (rating > 5), F.lit("rating_range"))
    )
    out_cols = ["source_file", "source_line", "snapshot_date", *S.RAW_FIELDS, "reason"]
    return judged.withColumn("reason", reason).where("reason IS NOT NULL AND NOT copy").select(*out_cols)


def impute_mean_rating(raw: DataFrame) -> DataFrame:
    """Cleaning that fills a missing rating with the file's exact mean valid rating.

    Rows missing any other field are dropped. Duplicates compare the six typed
    values with a missing rating equal to another missing one. Present ratings
    outside 1 to 5 are dropped; the file mean of the remaining present ratings
    fills the gaps, and files without any present rating drop their unrated rows.
    """
    valid = valid_rows(extract_listings(raw), rating_optional=True)
    kept = valid.groupBy("source_file", "snapshot_date", *TYPED_KEY).agg(
        F.min("source_line").alias("source_line")
    )
    means = kept.groupBy("source_file").agg(
        F.sum("rating_exact").alias("rating_total"), F.count("rating_exact").alias("rated")
    )
    fill = round_div(
        (F.col("rating_total") * F.lit(10**18)).cast("decimal(38,0)"), F.col("rated"), scale=2, num_scale=18
    ).cast(S.RATING)
    # One row per landed file: bounded by the number of loads, and too few keys to shuffle on.
    joined = kept.join(F.broadcast(means), "source_file", "inner")
    imputed = F.col("rating_exact").isNull()
    return joined.where(~imputed | (F.col("rated") > 0)).select(
        "listing_id", "host_id", "neighbourhood_name", "room_type", "minimum_nights",
        F.when(imputed, fill).otherwise(rounded_rating(F.col("rating_exact"))).alias("review_scores_rating"),
        imputed.alias("imputed"),
        "snapshot_date", "source_file", "source_line",
    )


def conflicting_listing_versions(clean: DataFrame) -> DataFrame:
    """Listings a file delivers in several different clean versions, and the version the load keeps.

    The upsert keeps the highest ``source_line``; two aggregations share the
    ``(file, listing)`` grouping.
    """
    values = ["host_id", "neighbourhood_name", "room_type", "minimum_nights", "review_scores_rating"]
    per_version = clean.groupBy("source_file", "snapshot_date", "listing_id", *values).agg(
        F.count(F.lit(1)).alias("rows"), F.max("source_line").alias("last_line")
    )
    per_listing = per_version.groupBy("source_file", "snapshot_date", "listing_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("rows").alias("clean_rows"),
        F.max_by(F.struct("last_line", "minimum_nights", "review_scores_rating"), F.col("last_line")).alias("win"),
    )
    return per_listing.where(F.col("versions") > 1).select(
        "source_file", "snapshot_date", "listing_id",
        F.col("versions").cast("bigint").alias("versions"),
        F.col("clean_rows").cast("bigint").alias("clean_rows"),
        F.col("win.last_line").alias("winning_line"),
        F.col("win.minimum_nights").alias("winning_minimum_nights"),
        F.col("win.review_scores_rating").alias("winning_rating"),
    )
