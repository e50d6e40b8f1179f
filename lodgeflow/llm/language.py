"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of its letter n-grams (two and three bytes of
UTF-8, lower case, hashed). Each language has a few centroids, clustered by
cosine, since its texts differ in kind. A new text takes the language of the
nearest centroid; if it is farther from it than nearly all texts it was learned
from, it is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.storage import documents
from lodgeflow.llm.words import text_chunks

DIMENSIONS = 4096
TRAINING_TEXTS = 2000        # labelled texts to learn from, about as many per language
CENTROIDS = 4                # per language
REJECTED_SHARE = 0.001       # of the texts learned from that would lie beyond the limit
UNDETERMINED = "und"

_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[:128] = 32
_LETTERS[97:123] = np.arange(97, 123)


def grams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, how often each hashed n-gram occurs."""
    for _, data, offsets in text_chunks(pc.utf8_lower(texts.cast(pa.large_string()))):
        code = _LETTERS[data]
        two = code[:-1] << np.uint32(8) | code[1:]
        three = two[:-1] << np.uint32(8) | code[2:]
        two, three = ((x * np.uint32(2654435761)) >> np.uint32(20) for x in (two, three))
        blank = np.uint32((32 << 8 | 32) * 2654435761 % 2**32 >> 20)
        for a, b in zip(offsets[:-1], offsets[1:]):
            counts = np.bincount(two[a:max(a, b - 1)], minlength=DIMENSIONS) + np.bincount(
                three[a:max(a, b - 2)], minlength=DIMENSIONS)
            counts[blank] = 0
            yield counts.astype(np.float32)


def normalised(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(counts) * idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


class LanguageModel:
    """Centroids by language, with the distance beyond which a text is rejected."""

    def __init__(self, counts: np.ndarray, langs: list[str]):
        self.idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        x, self.langs, rows = normalised(counts, self.idf), [], []
        rng = np.random.default_rng(5)
        for lang in sorted(set(langs)):
            own = x[[i for i, other in enumerate(langs) if other == lang]]
            centres = own[rng.choice(len(own), min(CENTROIDS, len(own)), replace=False)]
            for _ in range(12):
                near = (own @ centres.T).argmax(axis=1)
                centres = np.stack([own[near == k].mean(axis=0) if (near == k).any() else centres[k]
                                    for k in range(len(centres))])
                centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
            rows.append(centres)
            self.langs += [lang] * len(centres)
        self.centres = np.concatenate(rows) if rows else np.zeros((0, DIMENSIONS), np.float32)
        self.limit = float(np.quantile((x @ self.centres.T).max(axis=1), REJECTED_SHARE)) if rows else 0.0

    def predict(self, counts: np.ndarray) -> tuple[list[str], np.ndarray]:
        if not self.langs:
            return [UNDETERMINED] * len(counts), np.zeros(len(counts))
        likeness = normalised(counts, self.idf) @ self.centres.T
        return [self.langs[k] for k in likeness.argmax(axis=1)], np.clip(likeness.max(axis=1), 0, 1)


def learned(docs: DataFrame) -> LanguageModel:
    """Fits the model to a bounded sample of the rows that have a text and a lang."""
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    counts = {row.lang: row.n for row in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, TRAINING_TEXTS / len(counts) / n).otherwise(share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x.astype(np.float16).tobytes() for x in grams(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(rows, pa.binary())], ["lang", "counts"])

    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1_000_000)) < share * 1_000_000)
    rows = chosen.select("lang", "text").mapInArrow(run, "lang string, counts binary").collect()
    found = np.stack([np.frombuffer(r.counts, np.float16) for r in rows]) if rows else np.zeros((0, DIMENSIONS))
    return LanguageModel(np.minimum(found, 60000).astype(np.float32), [r.lang for r in rows])


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: doc_id, lang_pred, score (cosine to the nearest centroid) and rejected.

    A text that is null or has no letter gets ``und`` with score 0. Only the text is looked at.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                langs, scores = model.predict(np.stack(list(grams(part["text"]))))
                lettered = pc.fill_null(pc.match_substring_regex(part["text"], r"\p{L}"), False).to_numpy(False)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()),
                     pa.array([x if ok else UNDETERMINED for x, ok in zip(langs, lettered)], pa.string()),
                     pa.array(np.where(lettered, scores, 0.0), pa.float64()),
                     pa.array(~lettered | (scores < model.limit), pa.bool_())], ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, rejected boolean")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that is kept from learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of the whole documents table, learned from four fifths of its labelled rows."""
    docs = documents(spark, root)
    found = identified(docs, learned(docs.where(~held_out(5, 0))))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score", "rejected")
