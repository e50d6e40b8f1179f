"""Near-duplicate documents by SetSketch registers, verified on whole shingle sets.

A document's set holds its distinct five-word shingles (A-Z as a-z). Documents
belong together when the sets' intersection is at least 0.75 of their union,
directly or through a chain of such links.

1. Every set becomes a sketch: per register, the smallest of exponentially
   distributed hashes, kept as its truncated logarithm to a base near 1.
   Sketches of parts merge by taking each register's maximum.
2. Bands of registers form buckets. Chains of shared buckets form families,
   which nearly always hold both ends of a link (see ``miss_chance``).
3. Within a family, all sets are compared with that of its best-connected
   member. Those that don't link to it are then compared with the whole
   family, in blocks: a joint likelihood estimate from the registers drops
   clearly different pairs, exact set sizes decide on the rest.

Equal sets are collapsed first, so copies cost one row each. No group is held
by one task and no list of all pairs is written; what grows with the square of
a family is only the comparison of the members that its centre doesn't explain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.llm.storage import Rows, documents, stored
from lodgeflow.llm.words import mix, text_chunks, word_codes
from lodgeflow.operators.graph import connected_components

SHINGLE = 5
ROWS, BANDS = 6, 60
BASE, RATE, TOP = 1.001, 20.0, 2**16 - 1
LINK_PERCENT = 75
BLOCK_SHINGLES = 100_000
SPREAD = 200                # a family with more than one in so many members is dealt to several tasks

_seeds = np.random.default_rng(7)
_WEIGHTS = _seeds.integers(1, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FLIP = _seeds.integers(0, 2**32, ROWS * BANDS, dtype=np.uint32)
_TIMES = _seeds.integers(0, 2**31, ROWS * BANDS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND = _seeds.integers(1, 2**63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def miss_chance(similarity: float) -> float:
    """The chance that two sets of this similarity share no bucket."""
    return (1 - similarity**ROWS) ** BANDS


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, its distinct shingle codes in order; a text of fewer than five words has one, an empty one none."""
    for _, data, offsets in text_chunks(texts):
        words, first = word_codes(data, offsets)
        n = len(words)
        sums = np.zeros(n, np.uint64)
        for k in range(min(SHINGLE, n)):
            sums[:n - k] += words[k:] * _WEIGHTS[k]
        sums = mix(sums)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= SHINGLE:
                yield np.unique(sums[a:b - SHINGLE + 1])
            elif b > a:
                yield mix(np.array([np.sum(words[a:b] * _WEIGHTS[:b - a]) + np.uint64(b - a)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch of a set: floor(1 - log_b(smallest exponential hash)) per register, 0 for an empty set."""
    low = np.full(len(_FLIP), 2**32 - 1, np.uint32)
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(x), 256):
        np.minimum(low, ((x[at:at + 256, None] ^ _FLIP) * _TIMES).min(axis=0), out=low)
    if not len(x):
        return np.zeros(len(low), np.uint16)
    exponential = -np.log1p(-(low + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP).astype(np.uint16)


def joint_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely similarity of each set of a with each of b, given registers and set sizes (for a base near 1)."""
    above = np.empty((len(a), len(b)))
    below = np.empty((len(a), len(b)))
    for i, row in enumerate(a):
        above[i], below[i] = (row > b).sum(axis=1), (row < b).sum(axis=1)
    m = a.shape[1]
    u = size_a[:, None] / (size_a[:, None] + size_b[None, :])
    v = 1 - u
    left, right = u * u * (m - above), v * v * (m - below)
    return (left + right - np.sqrt((left - right) ** 2 + 4 * above * below * (u * v) ** 2)) / (2 * m * u * v)


def sketches(docs: DataFrame) -> DataFrame:
    """Per document: set size, two codes of the whole set, and a bucket code for each band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for found in shingle_sets(batch["text"]):
                bands = mix((registers(found).reshape(BANDS, ROWS) * _BAND).sum(axis=1, dtype=np.uint64))
                rows.append((len(found), int(np.sum(found).view(np.int64)),
                             int(np.sum(mix(found)).view(np.int64)), bands.view(np.int64) if len(found) else None))
            n, one, two, bands = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(n, pa.int64()), pa.array(one, pa.int64()),
                 pa.array(two, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_one", "set_two", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_one long, set_two long, bands array<long>")


def with_sets(docs: DataFrame, extra: str) -> DataFrame:
    """Adds each text's sorted shingle codes as bytes; ``extra`` names one more long column to carry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch[extra], batch["doc_id"], pa.array(sets, pa.binary())], [extra, "doc_id", "shingles"])

    return docs.select(extra, "doc_id", "text").mapInArrow(run, f"{extra} long, doc_id long, shingles binary")


def _linked(common: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    return 100 * common >= LINK_PERCENT * (size_a + size_b - common)


def centre_links(pairs: DataFrame) -> DataFrame:
    """Adds whether a member's set links to its centre's."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for own, centre in zip(batch["shingles"], batch["centre_shingles"]):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (own, centre))
                linked.append(bool(_linked(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))))
            yield pa.RecordBatch.from_arrays(
                [batch["family"], batch["doc_id"], batch["centre"], pa.array(linked, pa.bool_())],
                ["family", "doc_id", "centre", "linked"])

    return pairs.select("family", "doc_id", "shingles", "centre", "centre_shingles").mapInArrow(
        run, "family long, doc_id long, centre long, linked boolean")


def compare_blocks(ids_a: list[int], sets_a: list[np.ndarray], ids_b: list[int],
                   sets_b: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between two blocks of sets, thinned to a forest: each pair is (member, smallest id it hangs together with)."""
    size_a, size_b = np.array([len(s) for s in sets_a]), np.array([len(s) for s in sets_b])
    likely = joint_similarity(np.stack([registers(s) for s in sets_a]), np.stack([registers(s) for s in sets_b]),
                              size_a, size_b)
    # Six standard deviations of the estimate below the limit.
    likely = likely >= LINK_PERCENT / 100 - 6 * np.sqrt(0.25 / (ROWS * BANDS))
    rows, cols = np.flatnonzero(likely.any(axis=1)), np.flatnonzero(likely.any(axis=0))
    if not len(rows):
        return []
    common = np.zeros((len(rows), len(cols)), np.float32)
    codes_a = np.concatenate([sets_a[i] for i in rows])
    codes_b = np.concatenate([sets_b[j] for j in cols])
    shared = np.intersect1d(codes_a, codes_b)
    of_a, of_b = np.repeat(np.arange(len(rows)), size_a[rows]), np.repeat(np.arange(len(cols)), size_b[cols])
    at_a, at_b = np.searchsorted(shared, codes_a), np.searchsorted(shared, codes_b)
    for at, of, codes in ((at_a, of_a, codes_a), (at_b, of_b, codes_b)):
        at[(shared[np.minimum(at, len(shared) - 1)] != codes) if len(shared) else slice(None)] = -1
    for low in range(0, len(shared), 4096):
        width = min(4096, len(shared) - low)
        one, two = np.zeros((len(rows), width), np.float32), np.zeros((len(cols), width), np.float32)
        for table, at, of in ((one, at_a, of_a), (two, at_b, of_b)):
            here = (at >= low) & (at < low + width)
            table[of[here], at[here] - low] = 1
        common += one @ two.T
    links = np.argwhere(_linked(common.astype(np.int64), size_a[rows][:, None], size_b[cols][None, :]))
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for i, j in links:
        x, y = find(ids_a[rows[i]]), find(ids_b[cols[j]])
        root[max(x, y)] = min(x, y)
    return [(x, find(x)) for x in list(root) if find(x) != x]


def block_links(blocks: DataFrame) -> DataFrame:
    """Links of each pair of blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                sides = []
                for name in ("rest", "members"):
                    part = batch[name][row].as_py()
                    sides += [[x["doc_id"] for x in part], [np.frombuffer(x["shingles"], np.uint64) for x in part]]
                found = compare_blocks(*sides)
                yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)],
                                                 ["src", "dst"])

    return blocks.select("rest", "members").mapInArrow(run, "src long, dst long")


def joined_by_family(rows: DataFrame, per_family: DataFrame, large: DataFrame) -> DataFrame:
    """Joins rows with what is known of their family, without a large family meeting in one task.

    ``large`` has the parts that each large family is dealt to, SPREAD families at most; what is known of
    these goes to every part.
    """
    parts = F.coalesce("parts", F.lit(1))
    dealt = rows.join(F.broadcast(large), "family", "left").withColumn("part", F.pmod(F.xxhash64("doc_id"), parts)).drop("parts")
    known = per_family.join(F.broadcast(large), "family", "left").withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("parts")
    return dealt.join(known, ["family", "part"]).drop("part")


def near_duplicate_components(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id (smallest doc_id it hangs together with) and kept.

    Texts that are null or have no word have no shingle and link with nothing. Other columns of
    ``docs`` are ignored. Ties and repeated texts fall into one component under its smallest id, null only
    if none of them has an id; one row of each component is kept, also where ids repeat.
    """
    rows = Rows(spark, docs)
    return rows.with_component_ids(_components(spark, rows.columns("text")))


def distinct_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group, with all its columns."""
    rows = Rows(spark, docs)
    kept = _components(spark, rows.columns("text")).where("kept").select(F.col("doc_id").alias("row"))
    return rows.table.join(kept, "row", "left_semi").select("document.*")


def _components(spark: SparkSession, docs: DataFrame) -> DataFrame:
    sketched = stored(spark, sketches(docs), "sketches")
    alike = ["n_shingles", "set_one", "set_two"]
    classes = stored(spark, sketched.where("n_shingles > 0").groupBy(*alike).agg(
        F.min(F.struct("doc_id", "bands")).alias("first")).select(*alike, "first.*"), "distinct-sets")
    banded = classes.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("head")).where("n > 1")
    shares = stored(spark, banded.join(buckets, "bucket").groupBy("doc_id", "head").agg(F.sum("n").alias("weight")),
                    "shared-buckets")
    # A document ties the heads of its buckets together; a large group has many documents but few heads.
    least = F.min("head").over(Window.partitionBy("doc_id"))
    ties = shares.select(F.explode(F.array("doc_id", "head")).alias("src"), least.alias("dst")).where("src <> dst").distinct()
    families = connected_components(ties).select(
        F.col("vertex").alias("doc_id"), F.col("component").alias("family"))
    weights = shares.groupBy("doc_id").agg(F.sum("weight").alias("weight"))
    members = stored(spark, families.join(weights, "doc_id"), "families")
    sets = stored(spark, with_sets(docs.select("doc_id", "text").join(members, "doc_id"), "family"), "family-sets")
    centres = members.groupBy("family").agg(
        F.max(F.struct("weight", -F.col("doc_id"))).alias("best")).select((-F.col("best.col2")).alias("doc_id"))
    centre_sets = sets.join(centres, "doc_id").select(
        "family", F.col("doc_id").alias("centre"), F.col("shingles").alias("centre_shingles"))
    sizes = members.groupBy("family").agg(F.count(F.lit(1)).alias("n"))
    large = sizes.select("family", F.ceil(F.col("n") * SPREAD / max(members.count(), 1)).alias("parts")).where("parts > 1")
    tested = stored(spark, centre_links(joined_by_family(sets, centre_sets, large).where("doc_id <> centre")), "centre-links")
    # What the centre doesn't explain is compared with the whole family, block by block.
    sized = sets.withColumn("size", F.length("shingles") / 8)
    spread = sized.groupBy("family").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    unexplained = tested.where("NOT linked").select("family", "doc_id")
    open_families = spread.join(unexplained.select("family").distinct(), "family")

    def packed(rows: DataFrame, name: str) -> DataFrame:
        # Dealt by block, so that the sets of a large family never meet in one task.
        return rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))).repartition("family", "block").groupBy(
            "family", "block", "blocks").agg(F.collect_list(F.struct("doc_id", "shingles")).alias(name))

    rest = packed(sets.join(joined_by_family(unexplained, open_families, large).select("doc_id", "blocks"), "doc_id"), "rest")
    whole = packed(joined_by_family(sets, open_families, large), "members").drop("blocks")
    pairs = rest.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).join(whole, ["family", "block"])
    links = block_links(pairs.repartition(F.xxhash64("rest", "members"))).unionByName(
        tested.where("linked").select(F.col("doc_id").alias("src"), F.col("centre").alias("dst")))
    grouped = connected_components(stored(spark, links, "links"))
    labels = classes.join(grouped, F.col("doc_id") == F.col("vertex"), "left").select(
        *alike, F.coalesce("component", "doc_id").alias("component_id"))
    return sketched.select("doc_id", *alike).join(labels, alike, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicate_components(spark, documents(spark, root))
