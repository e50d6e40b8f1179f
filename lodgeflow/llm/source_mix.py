"""Mixing sources to target weights by pivotal dependent rounding.

A source with a target of r times its size wants r copies of each document:
the whole part is taken at once, the rest is a fractional copy probability.
Two fractional documents trade probability, weighted by their sizes so that the
expected number of words never changes, until one of them is 0 or 1. Groups of
documents do this independently and leave one fractional document each; those
meet again in fewer groups, level by level, until one per source is left, which
is rounded to the nearer side. A source therefore misses its target by at most
half of one document, while each document keeps its exact copy probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.llm.storage import Rows, documents, stored

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
GROUP = 1024


def sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and the number of words of the whole text (0 for a null)."""
    words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"[\t-\r ]+"), lambda w: w != ""))
    return docs.select("doc_id", "source", words.cast("long").alias("size"))


def targets(sized: DataFrame) -> DataFrame:
    """Per source its size and target in words.

    Weights go round the sources in code-point order, null last. A target stops at three times the
    source's size; what is left over is shared out by weight again until no source is above. The table
    has one row per source, so its windows are small however large the corpus is.
    """
    per = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]),
                          ((F.row_number().over(order) - 1) % len(WEIGHTS) + 1).cast("int"))
    per = per.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(MOST_COPIES)))
    # Sources fill up in the order of most / weight. The level if all before a source are full rises while
    # sources fill up and falls from then on, so the common level is the highest.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum(
        "weight").over(after)
    per = per.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return per.select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def settle(size: np.ndarray, chance: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, int]:
    """Rounds all chances but one to 0 or 1, keeping sum(size * chance); returns them and the open row, or -1."""
    chance = chance.copy()
    held = -1
    for i in range(len(size)):
        if not 0 < chance[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        a, b, p, q = size[held], size[i], chance[held], chance[i]
        up = min((1 - p) * a, q * b)      # words that can move from i to held
        down = min(p * a, (1 - q) * b)    # words that can move from held to i
        move = up if draws[i] * (up + down) < down else -down
        p, q = p + move / a, q - move / b
        p, q = (round(x) if abs(x - round(x)) < 1e-9 else x for x in (p, q))
        chance[held], chance[i] = p, q
        if not 0 < p < 1:
            held = i if 0 < q < 1 else -1
    return chance, held


def _settled(groups: DataFrame, last: bool) -> DataFrame:
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable").reset_index(drop=True)
        seed = [int(rows["doc_id"].iloc[0]) & (2**63 - 1), len(rows), int(rows["size"].sum())]
        chance, held = settle(rows["size"].to_numpy(float), rows["chance"].to_numpy(float),
                              np.random.default_rng(seed).random(len(rows)))
        if last and held >= 0:
            chance[held] = float(chance[held] >= 0.5)
        return rows.assign(chance=chance)

    return groups.groupBy("source", "bucket").applyInPandas(run, groups.schema)


def copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per row of docs: doc_id, source, size, source_size, target and the number of copies the mix takes.

    Reruns agree: all draws follow from document ids. Documents without words are taken as often as
    their source's rate says, rounded down. An empty table gives an empty result. Repeated rows and rows
    with a null id are drawn one by one, by their place in the table.
    """
    rows = Rows(spark, docs)
    return rows.with_ids(_copies(spark, rows.columns("text", "source")))


def _copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    sized = stored(spark, sizes(docs), "document-sizes")
    of_source = targets(sized).withColumn("rate", F.col("target") / F.greatest("source_size", F.lit(1)))
    groups = sized.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("groups"))
    per_source = of_source.alias("t").join(groups.alias("g"), F.col("t.source").eqNullSafe(F.col("g.source"))).select(
        "t.*", "g.groups").withColumnRenamed("source", "of")
    rated = sized.join(per_source, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    # A rate within rounding error of a whole number is that number.
    whole = F.floor(F.col("rate") + 1e-12)
    placed = stored(spark, rated.withColumn("whole", whole).withColumn(
        "chance", F.greatest(F.col("rate") - whole, F.lit(0.0))).withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id"), F.col("groups"))), "copy-chances")
    columns = ["source", "bucket", "doc_id", "size", "chance"]
    unsettled = placed.where("size > 0 AND chance > 0").select(*columns)
    settled, widest = [], placed.agg(F.max("groups")).first()[0] or 1
    while True:
        rounded = stored(spark, _settled(unsettled, last=widest == 1), "rounded-copies")
        settled.append(rounded.where("chance IN (0, 1)").select("doc_id", F.col("chance").alias("extra")))
        if widest == 1:
            break
        widest = math.ceil(widest / GROUP)
        unsettled = rounded.where("chance NOT IN (0, 1)").withColumn("bucket", F.pmod(F.col("bucket"), F.lit(widest)))
    extras = settled[0]
    for more in settled[1:]:
        extras = extras.unionByName(more)
    return placed.join(extras, "doc_id", "left").select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("long").alias("copies"))


def mixed_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The mix itself: every row of docs as often as it is taken."""
    rows = Rows(spark, docs)
    taken = _copies(spark, rows.columns("text", "source")).where("copies > 0").select(F.col("doc_id").alias("row"), "copies")
    return rows.table.join(taken, "row").select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of the whole documents table takes of each document, in words."""
    return copies(spark, documents(spark, root)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
