"""Learned quality score: a naive Bayes support vector machine.

A text's features are indicators of character-shape n-grams (letters, capitals,
digits and each mark by itself) that occur at all, or in more than a given share
of positions, of words that repeat the one before, and of hashed words and pairs of
words. Indicators of fewer than ``LEAST_TEXTS`` texts tell nothing. Each other one is scaled
by the logarithm of how much more often good texts have it than bad ones; a
linear model with hinge loss is then fitted by dual coordinate descent, and its
margins are turned into chances on texts it was not fitted to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.language import held_out
from lodgeflow.llm.storage import documents
from lodgeflow.llm.words import mix, text_chunks, word_codes

TRAINING_TEXTS = 6000        # labelled texts to learn from
SHARES = (0.0, 1 / 256, 1 / 64, 1 / 16)
LEAST_TEXTS = 8
COST, PASSES = 1.0, 15
GOOD_FROM = 0.7

_MARKS = "\n .,!?'\"-|#*$%&<>@+/()=_:;"
_SHAPES = np.full(256, 31, np.uint32)
_SHAPES[128:] = _SHAPES[97:123] = 0
_SHAPES[65:91] = 1
_SHAPES[48:58] = 2
_SHAPES[[ord(c) for c in _MARKS]] = np.arange(3, 3 + len(_MARKS))
_GRAMS = 1 << 15
_SHAPE_FEATURES = (_GRAMS + 2) * len(SHARES)
WORD_SLOTS = 1 << 17         # words and pairs of words told apart
FEATURES = _SHAPE_FEATURES + WORD_SLOTS


def indicators(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, the numbers of its features, ascending; an empty text has none."""
    for _, data, offsets in text_chunks(texts):
        shape = _SHAPES[data]
        three = shape[:-2] << np.uint32(10) | shape[1:-1] << np.uint32(5) | shape[2:]
        words, first = word_codes(data, offsets)
        same = np.concatenate([[False], words[1:] == words[:-1]]) if len(words) else np.zeros(0, bool)
        pairs = mix(words[:-1] * np.uint64(3) + words[1:])
        slots, pair_slots = ((x % np.uint64(WORD_SLOTS)).astype(np.int64) + _SHAPE_FEATURES for x in (words, pairs))
        for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            counts = np.bincount(three[a:max(a, b - 2)], minlength=_GRAMS)
            kinds = np.flatnonzero(counts)
            shares = counts[kinds] / max(b - a, 1)
            n = first[k + 1] - first[k]
            echoes = same[first[k] + 1:first[k + 1]].sum() / max(n, 1)
            repeats = 1 - len(np.unique(words[first[k]:first[k + 1]])) / max(n, 1)
            kinds = np.concatenate([kinds, [_GRAMS, _GRAMS + 1]])
            shares = np.concatenate([shares, [echoes / 4, repeats / 12]])
            shapes = np.sort(np.concatenate([kinds[shares > s] * len(SHARES) + i for i, s in enumerate(SHARES)]))
            own = np.unique(np.concatenate([slots[first[k]:first[k + 1]], pair_slots[first[k]:max(first[k], first[k + 1] - 1)]]))
            yield np.concatenate([shapes, own]).astype(np.int32)


def descend(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Weights of the hinge-loss model over ratio-scaled indicators, by dual coordinate descent."""
    weights, alpha = np.zeros(len(ratios)), np.zeros(len(rows))
    norms = np.array([(ratios[r] ** 2).sum() for r in rows])
    balance = np.where(signs > 0, (signs < 0).mean(), (signs > 0).mean()) * 2 * COST
    rng = np.random.default_rng(3)
    for _ in range(PASSES):
        for i in rng.permutation(len(rows)):
            if norms[i] > 0:
                row = rows[i]
                slope = signs[i] * (weights[row] @ ratios[row]) - 1
                new = min(max(alpha[i] - slope / norms[i], 0.0), balance[i])
                weights[row] += (new - alpha[i]) * signs[i] * ratios[row]
                alpha[i] = new
    return weights * ratios


class QualityModel:
    """Weights per feature, and the line that turns margins into chances."""

    def __init__(self, rows: list[np.ndarray], good: np.ndarray):
        self.weights, self.slope, self.shift = np.zeros(FEATURES), 0.0, 0.0
        if not len(rows) or good.all() or not good.any():
            self.shift = 4.0 if len(rows) and good.all() else -4.0 if len(rows) else 0.0
            return
        signs = np.where(good, 1.0, -1.0)
        fold = np.arange(len(rows)) % 3 == 0
        fitted = self._fit([r for r, out in zip(rows, fold) if not out], signs[~fold])
        margins = np.array([fitted[r].sum() for r, out in zip(rows, fold) if out])
        self.slope, self.shift = self._chances(margins, good[fold])
        self.weights = self._fit(rows, signs)

    @staticmethod
    def _fit(rows: list[np.ndarray], signs: np.ndarray) -> np.ndarray:
        seen = {s: np.ones(FEATURES) for s in (1.0, -1.0)}
        for row, sign in zip(rows, signs):
            seen[sign][row] += 1
        ratios = np.log(seen[1.0] / ((signs > 0).sum() + 2)) - np.log(seen[-1.0] / ((signs < 0).sum() + 2))
        ratios[seen[1.0] + seen[-1.0] < LEAST_TEXTS + 2] = 0
        return descend(rows, signs, ratios)

    @staticmethod
    def _chances(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
        """Logistic regression of the label on the margin, with smoothed labels."""
        wanted = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
        slope, shift = 1.0, 0.0
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
            spread, off = np.maximum(p * (1 - p), 1e-6), wanted - p
            x = np.stack([margins, np.ones(len(margins))])
            step = np.linalg.solve((x * spread) @ x.T + 1e-6 * np.eye(2), x @ off)
            slope, shift = slope + np.clip(step[0], -1, 1), shift + np.clip(step[1], -1, 1)
        return float(slope), float(shift)

    def score(self, row: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.weights[row].sum() + self.shift, -30, 30))))


def learned(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fits the model to a bounded sample of the labelled documents; rows without a label are left out."""
    labels = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = TRAINING_TEXTS / max(labels.count(), 1)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1_000_000)) < share * 1_000_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r.tobytes() for r in indicators(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"], pa.array(rows, pa.binary())],
                                             ["doc_id", "quality", "features"])

    # The sample is bounded, so it can go to every task.
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"), "text")
    rows = sorted(known.mapInArrow(run, "doc_id long, quality int, features binary").collect(), key=lambda r: r.doc_id)
    return QualityModel([np.frombuffer(r.features, np.int32) for r in rows], np.array([r.quality == 1 for r in rows], bool))


def scored(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per document: doc_id, score (chance of good quality) and predicted (1 from 0.7 on).

    Null texts count as empty; an empty text is scored by the model's base line alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.score(row) for row in indicators(batch["text"])])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(scores, pa.float64()),
                 pa.array((scores >= GOOD_FROM).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of the whole documents table, learned from three quarters of its labelled rows."""
    docs, labels = documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    found = scored(docs, learned(docs, labels.where(~held_out(4, 2))))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "score", "predicted")
