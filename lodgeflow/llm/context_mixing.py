"""How likely a text is: a context-mixing model of its bits, beside a count of its words.

**The model.** Several predictors each guess every bit of a text from a hashed context: the last one, two,
three, four or six bytes, or the word so far. Their tables count which half-bytes followed each context in
the learned texts. A mixer adds the guesses up on the logistic scale, with a set of weights for each bit of
a byte. Mixed guesses are bettered as the text goes by: after each block the weights move to where they
would have cost fewer bits. So a text's score depends on the learned texts and on itself alone.

Weights start from values fitted to all learned texts. As a table fits the texts it has counted too well,
the learned texts are parted in two halves, and each half is read with the tables of the other. Texts are then
scored with the counts of both. Each task carries its weights from text to text, so the fitted values vary slightly
with how the texts are dealt to tasks.

**The words.** Every word, and the end of the text, is also scored by its count in the learned texts, plus
one. Words that make up a millionth of all words or more, at most a million, are scored where the text is;
only the rest are looked up by a shuffle, so no frequent word gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.storage import documents, stored
from lodgeflow.llm.words import mix, text_chunks, word_codes

ORDERS = (1, 2, 3, 4, 6)       # bytes of context; one more predictor sees the word so far
PREDICTORS = len(ORDERS) + 1
SLOTS = 1 << 17                # contexts told apart by each predictor, for either half of a byte
BLOCK = 512                    # bytes between changes of the weights
CAUTION = 300.0                # how strongly weights keep to what they were
SCALE = 16.0                   # steps of a stored guess per unit of log odds
UNSEEN = 0.05                  # what is added to the counts of both values of a bit
FIRST_WEIGHT = 0.3             # where fitting starts
FITTING_BLOCK = 1 << 14        # bytes between changes of the weights while these are fitted
PART = 1 << 16                 # counts of a table that are summed together
FREQUENT = 1_000_000           # a word is frequent if it is one in so many
LARGEST = 1.8                  # weight of one predictor
END = 0xFF                     # ends each text; no byte of UTF-8

LN2 = float(np.log(2))
STEADY = np.eye(PREDICTORS, dtype=np.float32) * CAUTION * SCALE**2

# For each half-byte and each of its four bits, the node in the tree of half-bytes (1, then 2 and 3, 4 to 7, 8 to
# 15) where the bit is guessed, and whether it is one.
NODES = (np.arange(16)[:, None] | 16) >> np.arange(4, 0, -1)
ONES = np.arange(16)[:, None] >> np.arange(3, -1, -1) & 1 == 1
_ODD = np.random.default_rng(3).integers(1, 2**63, 3, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = np.uint64(65 - SLOTS.bit_length())
# What the first half of a byte adds to the code under which its second half is kept.
_SECOND = ((np.arange(256, dtype=np.uint64) >> np.uint64(4)) * _ODD[1] + _ODD[2]) * _ODD[0]
_FIRST_LETTER = 64


def symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the texts, each followed by END, and where the texts start, with the total at the end."""
    return np.insert(data, offsets[1:], END), offsets + np.arange(len(offsets))


def contexts(data: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """For each predictor where the tables keep the bytes: one row for their first halves, one for the second.

    The array is written over for the next predictor.
    """
    n = len(data)
    # The eight bytes before each byte as one number, the last of them lowest.
    past = np.ndarray(n, ">u8", np.append(np.zeros(8, np.uint8), data), strides=(1,)).astype(np.uint64)
    for back in range(max(ORDERS)):
        at = starts[:-1] + back
        past[at[at < starts[1:]]] &= np.uint64((1 << 8 * back) - 1)
    # The word so far: the sum of its letters' codes, each with its place in the word.
    opens = np.append(True, data[:-1] < _FIRST_LETTER)
    opens[starts[:-1]] = True
    words = np.flatnonzero(opens)
    begin = np.repeat(words, np.diff(words, append=n))
    place = (np.arange(n) - begin).astype(np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(mix(data + (place << np.uint64(8)) + np.uint64(1))))

    second, halves = _SECOND.take(data), np.stack([data >> 4, data & 15]).astype(np.uint64)
    slots = np.empty((2, n), np.uint64)
    for back in (*ORDERS, None):
        if back:
            np.bitwise_and(past, np.uint64((1 << 8 * back) - 1), out=slots[0])
            slots[0] |= np.uint64(back << 56)
        else:
            np.subtract(sums[:-1], sums.take(begin), out=slots[0])
        slots[0] *= _ODD[0]
        np.add(slots[0], second, out=slots[1])
        slots >>= _SHIFT
        slots <<= np.uint64(4)
        slots |= halves
        yield slots.view(np.int64)


def counted(data: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> None:
    """Adds the half-bytes after each context to counts, one row of SLOTS times 16 per predictor."""
    one = counts.dtype.type(1)  # numpy adds a number of the same type many times faster
    for row, slots in zip(counts, contexts(data, starts)):
        np.add.at(row, slots.ravel(), one)


def guesses(counts: np.ndarray) -> np.ndarray:
    """Log odds of a one, in steps of 1 / SCALE, at each of the 16 nodes of the half-bytes that follow a context."""
    level = counts.reshape(-1, 16).astype(np.float32)
    odds = np.zeros(level.shape, np.int8)
    for width in (8, 4, 2, 1):
        zero, one = level[:, 0::2], level[:, 1::2]
        odds[:, width:2 * width] = np.clip(np.rint(np.log((one + UNSEEN) / (zero + UNSEEN)) * SCALE), -127, 127)
        level = zero + one
    return odds


def by_half_byte(tables: np.ndarray) -> np.ndarray:
    """For each context and half-byte how strongly its four bits are expected, a byte each, packed in one number."""
    packed = np.empty((len(tables), SLOTS * 16), np.int32)
    for row, table in zip(packed, tables):
        odds = table.reshape(SLOTS, 16).take(NODES, axis=1)
        row[:] = np.where(ONES, odds, -odds).view(np.int32).ravel()
    return packed


def lookups(data: np.ndarray, starts: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """For either half of each byte what each predictor has packed for it."""
    found = np.empty((2, PREDICTORS, len(data)), np.int32)
    for k, (table, slots) in enumerate(zip(packed, contexts(data, starts))):
        found[:, k] = table[slots]
    return found


def expectations(found: np.ndarray) -> np.ndarray:
    """How strongly each predictor expects the value that each bit has: one row per bit of a byte and predictor."""
    seen = np.empty((2, 4, *found.shape[1:]), np.float32)
    seen[:] = np.ascontiguousarray(found).view(np.int8).reshape(*found.shape, 4).transpose(0, 3, 1, 2)
    return seen.reshape(8, PREDICTORS, -1)


def odds_against(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The mixed odds against the value that each bit has."""
    return np.exp(-weights[:, None] @ x)


def moved(weights: np.ndarray, x: np.ndarray, wrong: np.ndarray) -> np.ndarray:
    """The weights moved to where the bits would have cost less."""
    # Newton's step. A bit bends its cost by a quarter at most; every fourth byte stands for all.
    some = np.ascontiguousarray(x[:, :, ::4])
    pull = x @ (wrong / (1 + wrong)).swapaxes(1, 2)
    weights = weights + np.linalg.solve(some @ some.swapaxes(1, 2) + STEADY, pull)[:, :, 0]
    # So that the exponential stays finite.
    return np.clip(weights, -LARGEST / SCALE, LARGEST / SCALE)


def read(texts: pa.Array, packed: np.ndarray, first_weights: np.ndarray) -> Iterator[tuple[float, int]]:
    """Per text its bits and the symbols they stand for."""
    for _, data, offsets in text_chunks(texts, 1 << 16):
        data, starts = symbols(data, offsets)
        found = lookups(data, starts, packed)
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            bits, weights = 0.0, first_weights / SCALE
            for low in range(a, b, BLOCK):
                x = expectations(found[:, :, low:min(b, low + BLOCK)])
                wrong = odds_against(x, weights)
                bits += float(np.log(1 + wrong).sum(dtype=np.float64))
                if low + BLOCK < b:
                    weights = moved(weights, x, wrong)
            yield bits / LN2, b - a


def bit_tables(halves: list[DataFrame]) -> np.ndarray:
    """The predictors' guesses from either half of the texts and from both, of a fixed size: SLOTS * 16 bytes each."""

    def count(half: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((PREDICTORS, SLOTS * 16), np.int32)
        for batch in batches:
            for _, data, offsets in text_chunks(batch["text"], 1 << 16):
                counted(*symbols(data, offsets), counts)
        for part, own in enumerate(counts.reshape(-1, PART)):
            if own.any():
                packed = pa.compress(own.tobytes(), codec="zstd", asbytes=True)
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([half], pa.int32()), pa.array([packed])],
                                                 ["part", "half", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, half, packed in zip(batch["part"].to_pylist(), batch["half"].to_pylist(), batch["counts"]):
                own = np.frombuffer(pa.decompress(packed.as_buffer(), 4 * PART, codec="zstd"), np.int32)
                if part not in sums:
                    sums[part] = np.zeros((3, PART), np.int64)
                sums[part][[half, 2]] += own
        for part, totals in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([guesses(totals).tobytes()])],
                                             ["part", "guesses"])

    tables = np.zeros((3, PREDICTORS * SLOTS * 16 // PART, PART), np.int8)
    first, second = (texts.mapInArrow(partial(count, half), "part int, half int, counts binary")
                     for half, texts in enumerate(halves))
    for row in first.union(second).repartition("part").mapInArrow(add, "part int, guesses binary").toLocalIterator():
        tables[:, row.part] = np.frombuffer(row.guesses, np.int8).reshape(3, PART)
    return tables.reshape(3, PREDICTORS, -1)


def fitted_weights(halves: list[DataFrame], tables: np.ndarray) -> np.ndarray:
    """The mean of the weights along all texts, each half read with the other's tables.

    Each task carries its weights on from text to text and returns one row, their sum.
    """

    def run(table: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed, n = by_half_byte(table), 0
        weights, total = np.full((8, PREDICTORS), FIRST_WEIGHT / SCALE, np.float32), np.zeros((8, PREDICTORS))
        for batch in batches:
            for _, data, offsets in text_chunks(batch["text"], 1 << 16):
                found = lookups(*symbols(data, offsets), packed)
                for low in range(0, found.shape[2], FITTING_BLOCK):
                    x = expectations(found[:, :, low:low + FITTING_BLOCK])
                    weights = moved(weights, x, odds_against(x, weights))
                    total += weights * (SCALE * x.shape[2])
                    n += x.shape[2]
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total.ravel().tolist()])], ["n", "weights"])

    first, second = (texts.mapInArrow(partial(run, table), "n long, weights array<double>")
                     for texts, table in zip(halves, tables[::-1]))
    sums = first.union(second).where("n > 0").collect()
    if not sums:
        return np.full((8, PREDICTORS), FIRST_WEIGHT, np.float32)
    return (np.sum([r.weights for r in sums], axis=0) / sum(r.n for r in sums)).reshape(8, PREDICTORS).astype(np.float32)


def word_counts(docs: DataFrame) -> DataFrame:
    """Per word (as a code) how often it stands in learned texts and in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learned = batch["learned"].to_numpy(False).astype(np.int64)
            for row, data, offsets in text_chunks(batch["text"], 1 << 22):
                codes, first = word_codes(data, offsets)
                found, which, n = np.unique(codes, return_inverse=True, return_counts=True)
                of_learned = np.bincount(which, np.repeat(learned[row:row + len(first) - 1], np.diff(first)), len(found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(of_learned.astype(np.int64)), pa.array(n)],
                    ["word", "n_learned", "n_all"])

    return docs.select("learned", "text").mapInArrow(run, "word long, n_learned long, n_all long").groupBy("word").agg(
        F.sum("n_learned").alias("n_learned"), F.sum("n_all").alias("n_all"))


def scored(docs: DataFrame, frequent: pa.Table, tables: np.ndarray, weights: np.ndarray) -> DataFrame:
    """Per row the bits of its text, the sums over its frequent words, and its other words with their numbers."""
    order = np.argsort(frequent["word"].to_numpy())
    known, counts = frequent["word"].to_numpy()[order], frequent["n_learned"].to_numpy()[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = by_half_byte(tables)
        for batch in batches:
            found = []
            for _, data, offsets in text_chunks(batch["text"]):
                codes, first = word_codes(data, offsets)
                codes = codes.view(np.int64)
                at = np.minimum(np.searchsorted(known, codes), max(len(known) - 1, 0))
                hit = known[at] == codes if len(known) else np.zeros(len(codes), bool)
                count = np.where(hit, counts[at], 0) if len(known) else np.zeros(len(codes), np.int64)
                logs = np.log10(count + 1)
                for a, b in zip(first[:-1], first[1:]):
                    words, n = np.unique(codes[a:b][~hit[a:b]], return_counts=True)
                    found.append((b - a, np.count_nonzero(count[a:b]), logs[a:b].sum(), words, n))
            bits = list(read(batch["text"], packed, weights))
            sizes = np.cumsum([0, *[len(f[3]) for f in found]]).astype(np.int32)
            rare = pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *[f[k] for f in found]]))
                                               for k in (3, 4)], ["word", "n"])
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], batch["learned"], *[pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)],
                 pa.array([f[2] for f in found], pa.float64()), pa.ListArray.from_arrays(pa.array(sizes), rare),
                 pa.array([x[0] for x in bits], pa.float64()), pa.array([x[1] for x in bits], pa.int64())],
                ["row", "doc_id", "learned", "n_words", "n_known", "logs", "rare", "bits", "n_bytes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("row", "doc_id", "learned", "text").mapInArrow(
        run, f"row long, doc_id {kind}, learned boolean, n_words long, n_known long, logs double, "
             "rare array<struct<word:long,n:long>>, bits double, n_bytes long")


def text_likelihoods(spark: SparkSession, docs: DataFrame, learned: Column) -> DataFrame:
    """How likely each text is after learning the texts for which ``learned`` holds.

    Per row of ``docs``: doc_id, learned, n_tokens (words, and the end of the text), n_known (tokens that
    learned texts have), train_tokens, base_score and score (log10 of the text's probability by its words'
    counts and by the context-mixing model), and bits_per_byte of the model (the end counts as a byte).

    A null text counts as empty: it has the end only. Where ``learned`` is null the text is not learned.
    Repeated rows and null ids each keep their row, and other columns are ignored. Without any learned text
    the model expects either value of each bit alike.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    n_learned = docs.where("learned").count()
    half = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2))
    halves = [docs.where(F.col("learned") & (half == i)).select("text") for i in range(2)]
    tables = bit_tables(halves)
    weights = fitted_weights(halves, tables[:2])

    words = stored(spark, word_counts(docs), "word-counts")
    n_words, n_distinct, n_all = words.agg(
        F.coalesce(F.sum("n_learned"), F.lit(0)), F.count_if(F.col("n_learned") > 0), F.coalesce(F.sum("n_all"), F.lit(0))).first()
    frequent = words.where(F.col("n_all") * FREQUENT >= n_all).select("word", "n_learned").toArrow()
    rows = stored(spark, scored(docs.withColumn("row", F.monotonically_increasing_id()), frequent, tables[2], weights),
                  "text-scores")
    looked_up = rows.select("row", F.explode("rare").alias("w")).select("row", "w.*").join(
        words.where((F.col("n_all") * FREQUENT < n_all) & (F.col("n_learned") > 0)), "word").groupBy("row").agg(
        F.sum("n").alias("more_known"), F.sum(F.col("n") * F.log10(F.col("n_learned") + 1.0)).alias("more_logs"))
    train_tokens, distinct = n_words + n_learned, n_distinct + (n_learned > 0)
    base = (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + float(np.log10(n_learned + 1))
            - (F.col("n_words") + 1) * float(np.log10(train_tokens + distinct + 1)))
    return rows.drop("rare").join(looked_up, "row", "left").select(
        "doc_id", "learned", (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + F.coalesce("more_known", F.lit(0)) + int(n_learned > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
        (-F.col("bits") * float(np.log10(2))).alias("score"), (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the whole documents table; about one document in seven is held out from learning."""
    docs = documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return text_likelihoods(spark, docs, ~held_out).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
        "bits_per_byte")
