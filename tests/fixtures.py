"""Small hand-written snapshot rows with every awkward case the cleaning and load rules handle.

All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in
     ("id", "note", "host_id", "neighbourhood_cleansed", "room_type", "minimum_nights", "review_scores_rating")]
    + [T.StructField("snapshot_date", T.DateType()), T.StructField("source_file", T.StringType()),
       T.StructField("source_line", T.LongType()), T.StructField("landed_at", T.TimestampType()),
       T.StructField("last_scraped", T.StringType())]
)

BIG_ID = "1184023456789012345"

SNAPSHOT_1 = [
    ("1", 'kept: has "quotes", a comma\nand a newline', "10", "ALPHA", "Entire home/apt", "2", "4.5"),
    ("1", "dropped: duplicate once typed", "10", "ALPHA", "Entire home/apt", "2", "4.50"),
    ("2", "kept: 30 nights is long-term", "10", "ALPHA", "Entire home/apt", "30", "5"),
    ("3", "kept: 29 nights is short-term", "11", "ALPHA", "Private room", "29", "1"),
    ("4", "kept: negative nights; stored as 4.68", "10", "BETA", "Hotel room", "-1", "4.675"),
    ("5", "dropped: zero nights", "12", "BETA", "Shared room", "0", "4"),
    ("6", "dropped: below 1 before rounding", "12", "BETA", "Shared room", "1", "0.999"),
    ("7", "dropped: above 5 before rounding", "12", "BETA", "Shared room", "1", "5.004"),
    ("8", "dropped: wrong case", "12", "BETA", "private room", "1", "4"),
    ("9", "dropped: NA token", "12", "NA", "Private room", "1", "4"),
    ("10", "dropped: no rating", "12", "BETA", "Private room", "1", ""),
    (BIG_ID, "version X: overwritten", "13", "BETA", "Private room", "3", "3"),
    (BIG_ID, "version Y: wins", "13", "BETA", "Private room", "4", "3.5"),
    (BIG_ID, "dropped: duplicate of X", "13", "BETA", "Private room", "3", "3"),
]

SNAPSHOT_2 = [
    ("1", "changes hands", "14", "ALPHA", "Entire home/apt", "45", "4.8"),
    ("2", "now invalid", "10", "ALPHA", "Entire home/apt", "0", "5"),
    ("11", "new name that sorts first", "11", "ABBEY", "Shared room", "1", "4"),
]

D1 = dt.date(2025, 3, 1)
D2 = dt.date(2025, 3, 8)


def snapshot_rows(spark, snapshots=((D1, SNAPSHOT_1), (D2, SNAPSHOT_2))):
    rows = []
    for d, records in snapshots:
        f = f"landing/snapshot_date={d.isoformat()}/listings-000.csv.gz"
        landed = dt.datetime.combine(d + dt.timedelta(days=1), dt.time(6))
        for i, r in enumerate(records, start=1):
            rows.append((*r, d, f, i, landed, d.isoformat()))
    return spark.createDataFrame(rows, RAW_SCHEMA)
