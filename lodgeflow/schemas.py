"""Table names, column lists, schemas and cleaning constants."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw snapshot rows and the stored tables, by their file names under a root folder.
SNAPSHOT_ROWS = "listing_snapshot_rows"
STAGED = "staged_listings"
NEIGHBOURHOODS = "neighbourhood_dim"
REAL_HOSTS = "real_hosts"
HOST_TOKENS = "host_tokens"
PSEUDO_HOSTS = "pseudo_hosts"
FACTS = "listing_facts"

STORED_TABLES = (STAGED, NEIGHBOURHOODS, REAL_HOSTS, HOST_TOKENS, PSEUDO_HOSTS, FACTS)

# The six raw fields the load picks by header name.
RAW_FIELDS = (
    "id",
    "host_id",
    "neighbourhood_cleansed",
    "room_type",
    "minimum_nights",
    "review_scores_rating",
)
# Where a raw row came from: its snapshot, landed file and record number.
POSITION_FIELDS = ("snapshot_date", "source_file", "source_line")

LISTING_VALUES = ("host_id", "neighbourhood_name", "room_type", "minimum_nights", "review_scores_rating")
CLEAN_FIELDS = ("listing_id",) + LISTING_VALUES

# Missing-value tokens: pandas' default NA strings (without "None"), matched exactly.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
)

# Room types the load accepts, compared exactly (case and blanks matter).
ROOM_TYPES = ("Entire home/apt", "Private room", "Shared room", "Hotel room")

# Stays shorter than this many nights are short-term.
SHORT_TERM_NIGHTS = 30
SHORT_TERM = "short-term"
LONG_TERM = "long-term"

# Longest neighbourhood name or room type the stored staging table accepts.
MAX_TEXT_LENGTH = 100

RATING = T.DecimalType(4, 2)
D5 = T.DecimalType(18, 5)

STAGED_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("host_id", T.LongType()),
    T.StructField("neighbourhood_name", T.StringType()),
    T.StructField("room_type", T.StringType()),
    T.StructField("minimum_nights", T.IntegerType()),
    T.StructField("review_scores_rating", RATING),
])
NEIGHBOURHOOD_SCHEMA = T.StructType([
    T.StructField("neighbourhood_id", T.IntegerType()),
    T.StructField("neighbourhood_name", T.StringType()),
])
REAL_HOST_SCHEMA = T.StructType([T.StructField("host_id", T.LongType())])
HOST_TOKEN_SCHEMA = T.StructType([
    T.StructField("pseudo_host_id", T.StringType()),
    T.StructField("host_id", T.LongType()),
])
PSEUDO_HOST_SCHEMA = T.StructType([T.StructField("pseudo_host_id", T.StringType())])
FACT_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("pseudo_host_id", T.StringType()),
    T.StructField("neighbourhood_id", T.IntegerType()),
    T.StructField("room_type", T.StringType()),
    T.StructField("minimum_nights", T.IntegerType()),
    T.StructField("review_scores_rating", RATING),
])

TABLE_SCHEMAS = {
    STAGED: STAGED_SCHEMA,
    NEIGHBOURHOODS: NEIGHBOURHOOD_SCHEMA,
    REAL_HOSTS: REAL_HOST_SCHEMA,
    HOST_TOKENS: HOST_TOKEN_SCHEMA,
    PSEUDO_HOSTS: PSEUDO_HOST_SCHEMA,
    FACTS: FACT_SCHEMA,
}

# Tables that only ever gain rows.
INSERT_ONLY_TABLES = (REAL_HOSTS, HOST_TOKENS, PSEUDO_HOSTS)
