"""CSV sources and sinks: landed snapshot files, staging backups and report files.

Spark's CSV defaults corrupt this kind of input silently, so every read and
write here names its dialect: quoted fields may hold commas, line breaks and
doubled quotes; blanks at the edges of a field are kept; columns bind by the
header's names, never by position.
"""

from __future__ import annotations

import csv
import gzip
import io
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.csv as pa_csv
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow import schemas as S

READ_OPTIONS = {
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}


OPTIONAL_FIELDS = ["name", "description"]
SCANNED_FIELDS = ["id", *OPTIONAL_FIELDS, *S.RAW_FIELDS[1:]]
WHOLE, NOT_GZIP, CUT_OFF, WRONG_FIELDS = "whole", "not_gzip", "cut_off", "wrong_fields"
# Bytes of text parsed at a time; no record may be longer.
CSV_BLOCK = 1 << 24


def _file_records(path: str, content: bytes, wrong: Callable[[pa_csv.InvalidRow], str] | None) -> Iterator[pa.RecordBatch]:
    """The scanned fields of one file's records, bound by its own header; ``wrong`` decides on records of another width."""

    def text() -> BinaryIO:
        return gzip.open(io.BytesIO(content)) if path.endswith(".gz") else io.BytesIO(content)

    if path.endswith(".gz") and not content.startswith(b"\x1f\x8b"):
        raise gzip.BadGzipFile(path)
    header = next(csv.reader(io.TextIOWrapper(text(), "utf-8-sig", newline="")), [])
    absent = [c for c in S.RAW_FIELDS if c not in header]
    if absent:
        raise ValueError(f"{path} lacks required columns: {absent}")
    present = [c for c in SCANNED_FIELDS if c in header]
    records = pa_csv.open_csv(
        text(), pa_csv.ReadOptions(use_threads=False, block_size=CSV_BLOCK),
        pa_csv.ParseOptions(newlines_in_values=True, invalid_row_handler=wrong),
        pa_csv.ConvertOptions(include_columns=present, column_types=dict.fromkeys(present, pa.string())))
    for batch in records:
        yield pa.RecordBatch.from_arrays(
            [batch[c] if c in present else pa.nulls(len(batch), pa.string()) for c in SCANNED_FIELDS], SCANNED_FIELDS)


def _parsed(spark: SparkSession, root: str, pattern: str, judge: bool) -> DataFrame:
    """All records below root, each file read and parsed once by one task.

    With ``judge``, a damaged file doesn't stop the job, and one more row per file tells its status and records.
    """

    def rows_of(path: str, line: int, fields: pa.RecordBatch) -> pa.RecordBatch:
        lines = pa.array(range(line + 1, line + 1 + len(fields)), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array([path] * len(fields), pa.string()), lines, *fields.columns, pa.nulls(len(fields), pa.string())],
            ["path", "source_line", *SCANNED_FIELDS, "status"])

    def verdict(path: str, line: int, status: str) -> pa.RecordBatch:
        nothing = pa.RecordBatch.from_arrays([pa.nulls(1, pa.string()) for _ in SCANNED_FIELDS], SCANNED_FIELDS)
        row = rows_of(path, line - 1, nothing)
        return row.set_column(len(row.schema) - 1, "status", pa.array([status]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                line, wrong, status = 0, [], WHOLE
                note = (lambda row: wrong.append(row.number) or "skip") if judge else None
                try:
                    for fields in _file_records(path, content.as_py(), note):
                        yield rows_of(path, line, fields)
                        line += len(fields)
                except (EOFError, gzip.BadGzipFile, zlib.error) as err:
                    if not judge:
                        raise ValueError(f"{path} is damaged") from err
                    status = CUT_OFF if isinstance(err, EOFError) else NOT_GZIP
                if judge:
                    yield verdict(path, line, WRONG_FIELDS if wrong and status == WHOLE else status)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).load(root)
    fields = ", ".join(f"{c} string" for c in SCANNED_FIELDS)
    below = "\\Q" + root.split("://")[-1].rstrip("/") + "\\E/(.*)$"
    return files.select("path", "content").mapInArrow(parse, f"path string, source_line long, {fields}, status string").select(
        F.regexp_extract("path", below, 1).alias("source_file"), "source_line", *SCANNED_FIELDS, "status")


def scan_csv_snapshot(spark: SparkSession, root: str, pattern: str = "*.csv.gz") -> DataFrame:
    """Reads (gzipped) snapshot CSV files under ``root`` as text, binding fields by each file's own header.

    Files may differ in the number and order of their columns. The job fails if a file is damaged, has a
    record of another width than its header, or lacks a loaded column; ``name`` and ``description`` may be
    absent (NULL). ``source_file`` is the path below ``root``, ``source_line`` the record number after the
    header (from 1). Gzipped files do not split, so each is read by one task as a whole (2 GB at most), and
    parallelism comes from the number of files. Store the rows before using them more than once.
    """
    return _parsed(spark, root, pattern, judge=False).drop("status")


def judged_csv_files(spark: SparkSession, root: str, out: str, pattern: str = "*.csv.gz") -> tuple[DataFrame, DataFrame]:
    """Tells whole landed files from damaged ones: the status of every file, and the records of the whole ones.

    ``status`` is ``not_gzip``, ``cut_off`` (the compressed data ends early), ``wrong_fields`` (a record has
    more or fewer fields than the header) or ``whole``; ``records`` counts a whole file's. All files are
    parsed once, into ``out/parsed``; ``out/damaged`` lists the damaged ones, for another download (``out``
    must be a new folder). Files
    without a single byte are passed over, as Spark doesn't list them.
    """
    _parsed(spark, root, pattern, judge=True).write.parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    files = parsed.where("status IS NOT NULL").select(
        "source_file", "status", F.when(F.col("status") == WHOLE, F.col("source_line")).alias("records"))
    files.where(F.col("status") != WHOLE).write.parquet(f"{out}/damaged")
    damaged = spark.read.parquet(f"{out}/damaged")
    return files, parsed.where("status IS NULL").drop("status").join(damaged, "source_file", "left_anti")


def landed_csv_rows(spark: SparkSession, root: str, pattern: str = "*.csv.gz") -> DataFrame:
    """Landed CSV files as snapshot rows ready for ``extract_listings``.

    The snapshot date comes from a ``snapshot_date=YYYY-MM-DD`` folder in the
    file's path (NULL when there is none).
    """
    rows = scan_csv_snapshot(spark, root, pattern)
    day = F.regexp_extract(F.col("source_file"), r"snapshot_date=(\d{4}-\d{2}-\d{2})", 1)
    return rows.withColumn("snapshot_date", F.when(day != "", F.to_date(day)))


def write_stage_csv(clean: DataFrame, out: str) -> None:
    """One CSV folder per snapshot date, with a header and no index; reruns replace only their dates."""
    # No repartition by date: every task writes its own part file into each date folder, so a large
    # snapshot is written by many tasks, never funnelled through one.
    (clean.select(*S.CLEAN_FIELDS, "snapshot_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**WRITE_OPTIONS).partitionBy("snapshot_date").csv(out))


def write_by_snapshot(df: DataFrame, out: str) -> None:
    """Any rows carrying ``snapshot_date`` as CSV with a header, one folder per date; reruns replace their dates."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**WRITE_OPTIONS).partitionBy("snapshot_date").csv(out))


def read_stage_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads staging backups back, typed as clean rows (ids as 64-bit, ratings as decimal(4,2))."""
    text = (spark.read.options(**READ_OPTIONS).option("header", "true")
            .schema("listing_id string, host_id string, neighbourhood_name string, room_type string, "
                    "minimum_nights string, review_scores_rating string, snapshot_date date")
            .csv(path))
    return text.select(
        F.col("listing_id").cast("bigint").alias("listing_id"),
        F.col("host_id").cast("bigint").alias("host_id"),
        "neighbourhood_name", "room_type",
        F.col("minimum_nights").cast("int").alias("minimum_nights"),
        F.col("review_scores_rating").cast(S.RATING).alias("review_scores_rating"),
        "snapshot_date",
    )


def write_text_csv(df: DataFrame, out: str) -> None:
    """Writes any table's rows as CSV text with a header (one folder of part files)."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(out)


def write_report_csv(report: DataFrame, out: str) -> None:
    """One CSV file with a header, replacing an earlier one; keeps the report's row order.

    Reports are small aggregates, so one writer task is enough; a sorted
    report keeps its order because coalescing does not reshuffle rows.
    Decimals keep their trailing zeros (``1.70940``).
    """
    cols = [F.col(f.name).cast("string").alias(f.name) if f.dataType.typeName() == "decimal" else F.col(f.name)
            for f in report.schema.fields]
    report.select(*cols).coalesce(1).write.mode("overwrite").options(**WRITE_OPTIONS).csv(out)


def read_report_lines(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A report file read back as text: one row per data line, numbered from 1 in file order."""
    text = (spark.read.options(**READ_OPTIONS).option("header", "true")
            .schema(", ".join(f"`{c}` string" for c in columns)).csv(path))
    numbered = text.select("*", F.monotonically_increasing_id().alias("seq"))
    # A report file is small and written by one task.
    return numbered.select(F.row_number().over(Window.orderBy("seq")).cast("int").alias("line_number"), *columns)
