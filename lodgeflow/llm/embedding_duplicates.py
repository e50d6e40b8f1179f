"""Near-duplicate embeddings by product quantisation with an exact rerank.

Vectors of one label link when their cosine is 0.93 or more. Equal vectors are
collapsed first. A coarse quantiser deals the rest into lists, and a vector's
residual to its list's centre is stored as one small code per subspace. Each
vector then searches every list that a linked one could lie in, reading distances
to the codes from a table. As each code's own error is stored with it, this
drops no vector that is close enough, and exact cosines decide on the rest.

A linked vector lies within a known distance, but in an unknown direction. Near-duplicates
are taken to differ in the directions in which vectors differ from their list's centre.
Lists are searched up to ``REACH`` times the spread that this gives along the line between
two centres, and never beyond what any direction could reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.storage import Rows, stored
from lodgeflow.operators.graph import connected_components

LIMIT = 0.93
TRAINING_VECTORS = 20_000    # vectors to fit the quantisers to
LIST_SIZE = 512              # vectors wanted per list
SUBSPACES, CODES = 8, 64
REACH = 5.0
BLOCK = 512                  # vectors of a list compared at a time


def clustered(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """Centres of k clusters by squared distance."""
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        near = nearest(x, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        counts = np.bincount(near, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)


class Quantiser:
    """List centres and, for each subspace of the residuals, a book of codes."""

    def __init__(self, sample: np.ndarray, lists: int):
        rng = np.random.default_rng(11)
        self.centres = clustered(sample, lists, rng)
        residuals = sample - self.centres[nearest(sample, self.centres)]
        self.cuts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.books = [clustered(residuals[:, cut], CODES, rng) for cut in self.cuts]
        self.near = np.sqrt(2 - 2 * LIMIT)
        # For each pair of centres, how far along the line between them a linked vector is looked for.
        spread = residuals.T @ residuals
        across, along = self.centres @ self.centres.T, self.centres @ spread @ self.centres.T
        apart, spread_along = (np.maximum(np.diag(x)[:, None] + np.diag(x)[None] - 2 * x, 0) for x in (across, along))
        self.margin = self.near * np.sqrt(np.minimum(apart, REACH**2 * spread_along / max(np.trace(spread), 1e-12)))

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and distance to what the codes stand for, of each vector."""
        home = nearest(x, self.centres)
        rest = x - self.centres[home]
        codes = np.stack([nearest(rest[:, cut], book) for cut, book in zip(self.cuts, self.books)], axis=1)
        for m, (cut, book) in enumerate(zip(self.cuts, self.books)):
            rest[:, cut] -= book[codes[:, m]]
        return home, codes.astype(np.uint8), np.linalg.norm(rest, axis=1)

    def searched(self, x: np.ndarray, home: np.ndarray) -> np.ndarray:
        """Which lists may hold a vector linked to each of x."""
        squares = (self.centres**2).sum(axis=1) - 2 * x @ self.centres.T
        beyond = (squares - squares[np.arange(len(x)), home][:, None]) / 2
        return beyond <= self.margin[home] + 1e-9

    def close(self, queries: np.ndarray, of_list: int, codes: np.ndarray, errors: np.ndarray) -> np.ndarray:
        """Which coded vectors of a list may lie near enough to each query, by table lookup."""
        rest, total = queries - self.centres[of_list], np.zeros((len(queries), len(codes)))
        for m, (cut, book) in enumerate(zip(self.cuts, self.books)):
            table = ((rest[:, None, cut] - book[None]) ** 2).sum(axis=2)
            total += table[:, codes[:, m]]
        return np.sqrt(total) <= self.near + errors + 1e-6


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def forest(links: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> list[tuple[int, int]]:
    """Links of a block as (vector, smallest vector it hangs together with)."""
    top = np.iinfo(np.int64).max
    row_least, col_least = rows.copy(), cols.copy()
    while True:
        new_rows = np.minimum(row_least, np.where(links, col_least[None, :], top).min(axis=1))
        new_cols = np.minimum(col_least, np.where(links, new_rows[:, None], top).min(axis=0))
        if (new_rows == row_least).all() and (new_cols == col_least).all():
            break
        row_least, col_least = new_rows, new_cols
    pairs = set(zip(rows.tolist(), row_least.tolist())) | set(zip(cols.tolist(), col_least.tolist()))
    return sorted((a, b) for a, b in pairs if a != b)


def _matrix(cells: pa.ListScalar, name: str, kind: type) -> np.ndarray:
    return np.stack([np.frombuffer(x, kind) for x in cells.values.field(name).to_pylist()])


def block_links(blocks: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Compares blocks of searching vectors with blocks of a list; per vector its links there, and what it joins."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                queries, members = batch["queries"][i], batch["members"][i]
                ids, others = (c.values.field("class_id").to_numpy(False).astype(np.int64) for c in (queries, members))
                x, y = _matrix(queries, "vector", np.float32).astype(float), _matrix(members, "vector", np.float32).astype(float)
                may = quantiser.close(unit(x), batch["list"][i].as_py(), _matrix(members, "codes", np.uint8),
                                      members.values.field("error").to_numpy(False))
                may &= ids[:, None] != others[None, :]
                rows, cols = np.nonzero(may)
                exact = np.einsum("ij,ij->i", x[rows], y[cols]) / (
                    np.linalg.norm(x, axis=1)[rows] * np.linalg.norm(y, axis=1)[cols])
                may[rows, cols] = exact >= LIMIT
                linked = may @ members.values.field("n").to_numpy(False)
                joined = forest(may, ids, others)
                found = [(a, int(n), None) for a, n in zip(ids.tolist(), linked) if n] + [(a, 0, b) for a, b in joined]
                yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in range(3)],
                                                 ["class_id", "links", "joins"])

    return blocks.select("list", "queries", "members").mapInArrow(run, "class_id long, links long, joins long")


def embedding_components(spark: SparkSession, vectors: DataFrame) -> DataFrame:
    """Per row of vec_id, embedding, label: vec_id, n_links, component_id and kept.

    Vectors that are null or zero, hold a null or non-finite component or have no label link with
    nothing. Vectors of different lengths don't link; each length is searched on its own. Equal vectors
    link with each other. Rows with repeated or null ids are vectors of their own; a component takes the
    smallest id among its rows.
    """
    rows = Rows(spark, vectors, "vec_id")
    vectors = rows.columns("label", "embedding")
    fine = "embedding IS NOT NULL AND label IS NOT NULL AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    usable = vectors.where(fine + " AND exists(embedding, x -> x <> 0)").select("vec_id", "label", "embedding")
    # Embeddings of a table come in one length or a few.
    lengths = [r.length for r in usable.select(F.size("embedding").alias("length")).distinct().collect()]
    none = spark.createDataFrame([], "vec_id long, links long, component long")
    found = reduce(DataFrame.unionByName, [_linked(spark, usable.where(F.size("embedding") == n)) for n in lengths], none)
    return rows.with_component_ids(vectors.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _linked(spark: SparkSession, usable: DataFrame) -> DataFrame:
    """Number of links and component of each of the given vectors, all of one length."""
    classes = stored(spark, usable.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("class_id"), F.count(F.lit(1)).alias("n")), "distinct-vectors")
    total = classes.count()
    sample = classes.where(F.pmod(F.xxhash64("class_id"), F.lit(1_000_000)) < TRAINING_VECTORS / total * 1_000_000)
    fitted = np.array([r.embedding for r in sample.select("embedding").collect()] or
                      [classes.first()["embedding"]], float)
    quantiser = Quantiser(unit(fitted), max(1, min(total // LIST_SIZE, len(fitted) // 16)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            raw = batch["embedding"].flatten().to_numpy(False).astype(np.float32).reshape(len(batch), -1)
            x = unit(raw.astype(float))
            home, codes, errors = quantiser.encode(x)
            lists = [np.flatnonzero(row).astype(np.int32) for row in quantiser.searched(x, home)]
            yield pa.RecordBatch.from_arrays(
                [batch["label"], batch["class_id"], batch["n"], pa.array([r.tobytes() for r in raw], pa.binary()),
                 pa.array(home.astype(np.int32)), pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(errors, pa.float64()), pa.array(lists, pa.list_(pa.int32()))],
                ["label", "class_id", "n", "vector", "home", "codes", "error", "lists"])

    kind = classes.schema["label"].dataType.simpleString()
    coded = stored(spark, classes.select("label", "class_id", "n", "embedding").mapInArrow(
        encode, f"label {kind}, class_id long, n long, vector binary, home int, codes binary, error double, "
                "lists array<int>"), "coded-vectors")

    def blocks(rows: DataFrame, name: str, *fields: str) -> DataFrame:
        """Packs the rows of each label and list into blocks of about BLOCK."""
        counts = rows.groupBy("label", "list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
        return rows.join(counts, ["label", "list"]).withColumn("block", F.pmod(F.xxhash64("class_id"), "blocks")).groupBy(
            "label", "list", "block").agg(F.collect_list(F.struct(*fields)).alias(name)).drop("block")

    members = blocks(coded.withColumnRenamed("home", "list"), "members", "class_id", "n", "vector", "codes", "error")
    queries = blocks(coded.withColumn("list", F.explode("lists")), "queries", "class_id", "vector")
    found = stored(spark, block_links(queries.join(members, ["label", "list"]), quantiser), "vector-links")
    grouped = connected_components(found.where("joins IS NOT NULL"), "class_id", "joins")
    links = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    classes = classes.join(links, "class_id", "left").join(
        grouped.withColumnRenamed("vertex", "class_id"), "class_id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"),
        F.coalesce("component", "class_id").alias("component"))
    return usable.join(classes, ["label", "embedding"]).select("vec_id", "links", "component")


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole embeddings table."""
    return embedding_components(spark, spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"))
