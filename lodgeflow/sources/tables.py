"""Reading the landed snapshot rows and the stored tables from a root folder.

Tables live as Parquet folders named ``<root>/<table>.parquet``. Reads go
through ``spark.read.parquet`` so that column pruning and filter pushdown
reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow import schemas as S


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table read with its declared schema (no schema-inference pass over the files)."""
    schema = S.TABLE_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(table_path(root, name))
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """The raw landed snapshot rows, every field as text."""
    return spark.read.parquet(table_path(root, S.SNAPSHOT_ROWS))


def read_stored(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in S.STORED_TABLES}
