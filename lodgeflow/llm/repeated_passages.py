"""Removing passages of 400 bytes or more that occur anywhere else in the corpus.

Sorting every suffix of a corpus needs tens of bytes of disk for each byte of
text. Here only a sample of positions is compared, chosen by content so that
equal passages choose equal positions:

* Every 256 neighbouring 145-byte strings elect the one with the smallest code.
  Any 400-byte string contains exactly 256 of them, hence an elected one, and
  equal 400-byte strings elect the same.
* An elected string stands for the up to 256 passages around it. If the whole
  stretch that these cover occurs twice, all of them do. If the part that they
  have in common is unique, none of them does. Only what lies between is split,
  into 16 stretches of 16 passages and then into single passages.

The outcome is exact, up to collisions of 64-bit codes. Rows are codes and
positions; a passage shared by many documents is one group in an aggregation
and is never listed in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.storage import Rows, documents, stored
from lodgeflow.llm.words import prefix_codes, span_codes, text_chunks

PASSAGE = 400
STRETCHES = (256, 16, 1)     # passages that one row stands for, step by step
CORE = PASSAGE - STRETCHES[0] + 1
_ROW = "doc_id long, low int, core long, full long"
_NONE = np.uint64(2**64 - 1)


def sliding(x: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The best of every ``width`` neighbours."""
    n = len(x) - width + 1
    if n <= 0:
        return x[:0]
    blocks = np.concatenate([x, np.repeat(x[-1:], -len(x) % width)]).reshape(-1, width)
    ahead = best.accumulate(blocks, axis=1).ravel()
    behind = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(behind[:n], ahead[width - 1:width - 1 + n])


def elected(codes: np.ndarray) -> np.ndarray:
    """Positions whose code is the smallest of some STRETCHES[0] neighbours."""
    width = STRETCHES[0]
    least = sliding(codes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    return np.flatnonzero((sliding(np.concatenate([edge, least, edge]), width, np.maximum) == codes) & (codes != _NONE))


def stretch_codes(total: np.ndarray, low: np.ndarray, passages: int, start: np.ndarray, end: np.ndarray) -> tuple:
    """Codes of what the passages from low on have in common and of all they cover (None beyond the text's ends)."""
    core = span_codes(total, low + passages - 1, low + PASSAGE)
    inside = (low >= start) & (low + passages - 1 + PASSAGE <= end)
    at = np.where(inside, low, start)
    full = span_codes(total, at, np.where(inside, low + passages - 1 + PASSAGE, at))
    return core.view(np.int64), pa.array(full.view(np.int64), mask=~inside)


def elected_stretches(docs: DataFrame) -> DataFrame:
    """One row for each elected string of each text: position and codes of the stretch around it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(False).astype(np.int64)
            for first, data, offsets in text_chunks(batch["text"]):
                if len(data) < PASSAGE:
                    continue
                total = prefix_codes(data)
                at = np.arange(len(data) - CORE + 1)
                codes = span_codes(total, at, at + CORE)
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(at)]
                ends = offsets[row + 1]
                codes[(at + CORE > ends) | (ends - offsets[row] < PASSAGE)] = _NONE
                at = elected(codes)
                start, end, low = offsets[row[at]], ends[at], at - STRETCHES[0] + 1
                core, full = stretch_codes(total, low, STRETCHES[0], start, end)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first + row[at]]), pa.array((low - start).astype(np.int32)), pa.array(core), full],
                    ["doc_id", "low", "core", "full"])

    return docs.select("doc_id", "text").mapInArrow(run, _ROW)


def split_stretches(rows: DataFrame, wide: int, narrow: int) -> DataFrame:
    """Splits the stretches listed in each text's ``lows``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, lows in zip(batch["doc_id"], batch["text"], batch["lows"]):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                low = np.unique(lows.values.to_numpy(False)[:, None] + np.arange(0, wide, narrow)).astype(np.int64)
                low = low[(low + narrow > 0) & (low + PASSAGE <= len(data))]
                core, full = stretch_codes(prefix_codes(data), low, narrow, np.zeros_like(low), np.full_like(low, len(data)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(low), doc_id.as_py())), pa.array(low.astype(np.int32)), pa.array(core), full],
                    ["doc_id", "low", "core", "full"])

    return rows.select("doc_id", "text", "lows").mapInArrow(run, _ROW)


def compared(spark: SparkSession, rows: DataFrame, passages: int) -> tuple[DataFrame, DataFrame]:
    """Stretches that occur elsewhere as a whole, and those that need splitting, one for each distinct stretch."""
    again = rows.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core")
    rows = stored(spark, rows.join(again, "core").withColumn(
        "known", F.coalesce("full", F.xxhash64("doc_id", "low"))), "shared-stretches")
    kinds = stored(spark, rows.groupBy("core", "known").agg(
        F.count("full").alias("n"), F.min(F.struct("doc_id", "low")).alias("first")), "distinct-stretches")
    whole = rows.join(kinds.where("n > 1").select("core", "known"), ["core", "known"]).select(
        "doc_id", "low", F.lit(passages).alias("passages"))
    several = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core")
    return whole, kinds.join(several, "core").select("first.*")


def without_spans(rows: DataFrame) -> DataFrame:
    """Per text with ``found`` stretches: the maximal byte spans they cover, and the bytes that stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, found in zip(batch["doc_id"], batch["text"], batch["found"]):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                low = found.values.field("low").to_numpy(False)
                edges = np.zeros(len(data) + 1, np.int32)
                np.add.at(edges, low, 1)
                np.add.at(edges, low + found.values.field("passages").to_numpy(False) + PASSAGE - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]))).reshape(-1, 2)
                out.append({"doc_id": doc_id.as_py(), "spans": [{"start": a, "end": b} for a, b in turns.tolist()],
                            "kept": data[~gone].tobytes()})
            yield pa.RecordBatch.from_pylist(out, pa.schema([
                ("doc_id", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                ("kept", pa.binary())]))

    return rows.select("doc_id", "text", "found").mapInArrow(
        run, "doc_id long, spans array<struct<start:int,end:int>>, kept binary")


def repeated_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that hold a repeated passage: doc_id, its spans in bytes (end exclusive) and the bytes kept.

    Passages never cross documents; one that occurs twice in the same text counts, overlaps included.
    Nulls and texts under 400 bytes have none. Columns other than doc_id and text are ignored. Every row
    is a text of its own, also where ids repeat or are null, so the passages of a repeated row all go.
    """
    rows = Rows(spark, docs)
    return rows.with_ids(_passages(spark, rows.columns("text")))


def _passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    rows = stored(spark, elected_stretches(docs), "elected-stretches")
    found, open_ = compared(spark, rows, STRETCHES[0])
    concerned = found.select("doc_id").unionByName(open_.select("doc_id")).distinct()
    texts = stored(spark, docs.join(concerned, "doc_id"), "texts-with-repeats")
    for wide, narrow in zip(STRETCHES, STRETCHES[1:]):
        lows = open_.groupBy("doc_id").agg(F.collect_list("low").alias("lows"))
        rows = stored(spark, split_stretches(texts.join(lows, "doc_id"), wide, narrow), "split-stretches")
        more, open_ = compared(spark, rows, narrow)
        found = found.unionByName(more)
    spans = found.groupBy("doc_id").agg(F.collect_list(F.struct("low", "passages")).alias("found"))
    return without_spans(texts.join(spans, "doc_id"))


def passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated passages does to each text of the whole documents table."""
    rows = Rows(spark, documents(spark, root))
    docs = rows.columns("text")
    changed = _passages(spark, docs).select(
        "doc_id", F.length("kept").alias("n_kept"), F.size("spans").alias("n_spans"), F.sha2("kept", 256).alias("sha"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    whole = docs.select("doc_id", F.length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole_sha"))
    return rows.with_ids(whole.join(changed, "doc_id", "left").select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.coalesce("n_kept", "n_bytes")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("sha", "whole_sha").alias("kept_sha256")))
