"""Connected components of an undirected edge list, as iterated DataFrame joins.

Min-label propagation with pointer jumping: each round a vertex takes the
smallest label among itself, its neighbours and its label's label. Every
round is a pair of shuffle joins and an aggregation, written to the shared
work folder so that long chains do not grow the plan and a lost executor
costs no earlier round. Rounds run until no label changes, however long the
chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.session import work_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Returns ``(vertex, component)``: component is the smallest vertex id reachable from it."""
    spark = edges.sparkSession
    folder = work_dir(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    both = written(pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                                .alias("e")).select("e.*").distinct(), "edges")
    labels = written(both.groupBy("a").agg(F.min(F.least("a", "b")).alias("label")).select(
        F.col("a").alias("vertex"), "label"), "round-0")
    step, moving = 0, True
    while moving:
        step += 1
        near = both.join(labels.select(F.col("vertex").alias("b"), "label"), "b").groupBy(
            F.col("a").alias("vertex")).agg(F.min("label").alias("near"))
        jump = labels.select(F.col("vertex").alias("label"), F.col("label").alias("far"))
        labels = written(labels.drop("moved").join(near, "vertex").join(jump, "label").select(
            "vertex", F.least("label", "near", "far").alias("label"),
            (F.least("near", "far") < F.col("label")).alias("moved")), f"round-{step}")
        moving = not labels.where("moved").isEmpty()
    return labels.select("vertex", F.col("label").alias("component"))


def handover_components(changes: DataFrame) -> DataFrame:
    """Groups hosts linked by listings passing between them, directly or through chains."""
    folder = work_dir(changes.sparkSession, "handovers")
    changes.select("previous_host_id", "host_id", "listing_id").write.parquet(folder)
    changes = changes.sparkSession.read.parquet(folder)
    comp = connected_components(changes, "previous_host_id", "host_id")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    listings = changes.join(comp.withColumnRenamed("vertex", "host_id"), "host_id").groupBy("component").agg(
        F.count_distinct("listing_id").alias("component_listings"))
    return comp.join(sizes, "component").join(listings, "component").select(
        F.col("vertex").alias("host_id"),
        F.col("component").alias("component_id"),
        F.col("component_size").cast("bigint").alias("component_size"),
        F.col("component_listings").cast("bigint").alias("component_listings"),
    )
