"""Intermediate tables, written to the shared folder so that they outlive any executor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lodgeflow.session import work_dir


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Writes the rows once under ``spark.checkpoint.dir`` and returns them as read from there."""
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


class Rows:
    """Rows told apart by a number of their own (``row``), with their columns in a struct (``document``).

    Where ids are whole numbers, unique and never null, they serve. Otherwise a copy of the rows is stored with
    new numbers, so that repeated rows and rows without an id each get a result of their own.
    """

    def __init__(self, spark: SparkSession, rows: DataFrame, key: str = "doc_id"):
        self.key, document = key, F.struct("*").alias("document")
        doubtful = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col(key).isNull() | (F.col("n") > 1))
        self.unique = isinstance(rows.schema[key].dataType, IntegralType) and doubtful.isEmpty()
        self.table = rows.select(F.col(key).cast("long").alias("row"), document) if self.unique else stored(
            spark, rows.select(F.monotonically_increasing_id().alias("row"), document), "numbered-rows")

    def columns(self, *names: str) -> DataFrame:
        """The given columns, with the number in place of the id."""
        return self.table.select(F.col("row").alias(self.key), *[f"document.{name}" for name in names])

    def with_ids(self, found: DataFrame) -> DataFrame:
        """Puts the ids back in place of the numbers."""
        if self.unique:
            return found
        ids = self.table.select(F.col("row").alias(self.key), F.col(f"document.{self.key}").alias("id_of_row"))
        return found.join(ids, self.key).withColumn(self.key, F.col("id_of_row")).select(*found.columns)

    def with_component_ids(self, found: DataFrame) -> DataFrame:
        """The same for components: each takes the smallest id among its rows, and keeps one row with that id."""
        if self.unique:
            return found
        ids = self.table.select(F.col("row").alias(self.key), F.col(f"document.{self.key}").alias("id_of_row"))
        named = found.join(ids, self.key)
        least = F.min(F.struct(F.col("id_of_row").isNull(), F.col("id_of_row").alias("id"), F.col(self.key).alias("row")))
        heads = named.groupBy("component_id").agg(least.alias("head"))
        return named.join(heads, "component_id").withColumn("kept", F.col("head.row") == F.col(self.key)).withColumn(
            self.key, F.col("id_of_row")).withColumn("component_id", F.col("head.id")).select(*found.columns)
