"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a longest stretch of words with smallest period q (words q apart are
equal) that goes through its period at least four times and has six words or more.

Every word of a run occurs at least four times in it. So a word that is rarer than
that within its segment of the text can't belong to a run, and splits the segment.
That makes other words rare in the parts, which split in turn, until nothing
changes. Ordinary prose is gone by then. The segments that survive are scanned lag
by lag: a run of period q has the same word at four neighbouring multiples of q.
Places inside a known run of a shorter period are passed over, as they can only show
a multiple of that period.

Texts are handled whole, one by one within their rows, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.words import prefix_codes, span_codes, text_chunks, word_spans

LEAST_ROUNDS = 4
LEAST_WORDS = 6

Run = tuple[int, int, int]


def surviving_segments(words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, end) of the segments in which every word occurs LEAST_ROUNDS times or more.

    Text k holds the words from first[k] to first[k + 1]; all texts are split side by side.
    """
    at = np.arange(len(words))
    segment = np.repeat(np.arange(len(first) - 1), np.diff(first))
    names = int(words.max()) + 1 if len(words) else 1
    while len(at):
        _, which, count = np.unique(segment * names + words[at], return_inverse=True, return_counts=True)
        keep = (count[which] >= LEAST_ROUNDS) & (np.bincount(segment)[segment] >= LEAST_WORDS)
        if keep.all():
            break
        at, segment = at[keep], segment[keep]
        segment = np.cumsum((np.diff(at, prepend=at[:1]) > 1) | (np.diff(segment, prepend=segment[:1]) > 0))
    edges = np.flatnonzero(np.diff(segment, prepend=-1, append=-1)) if len(at) else []
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(at[a]), int(at[b - 1]) + 1


def _equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of a and b are equal."""
    done, step = 0, 64
    while done < len(a):
        differ = np.flatnonzero(a[done:done + step] != b[done:done + step])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, 2 * step
    return len(a)


def lag_scan(words: np.ndarray) -> list[Run]:
    """(start, length, period) of all runs of one segment."""
    n, found = len(words), []
    # For each word, where the known run over it that reaches furthest ends.
    until = np.zeros(n, np.int64)
    for lag in range(1, n // LEAST_ROUNDS + 1):
        grid = words[::lag]
        same = grid[:-1] == grid[1:]
        hits = np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * lag
        beyond = 0
        for i in hits[until[hits] <= hits + 3 * lag].tolist():
            if i < beyond:
                continue
            beyond = i + _equal_ahead(words[i:n - lag], words[i + lag:])
            start = i - _equal_ahead(words[:i][::-1], words[lag:i + lag][::-1])
            end = beyond + lag
            if end - start >= max(LEAST_WORDS, LEAST_ROUNDS * lag) and until[start] < end:
                found.append((start, end - start, lag))
                until[start:end] = np.maximum(until[start:end], end)
    return found


def runs_of_texts(texts: pa.Array) -> Iterator[tuple[list[Run], str]]:
    """Per text its runs, by start and period, and the text without their repeats."""
    for _, data, offsets in text_chunks(texts):
        starts, ends, first = word_spans(data, offsets)
        words = np.unique(span_codes(prefix_codes(data), starts, ends), return_inverse=True)[1]
        found: dict[int, list[Run]] = {}
        for a, b in surviving_segments(words, first):
            text = int(np.searchsorted(first, a, "right")) - 1
            found.setdefault(text, []).extend((a + s, length, period) for s, length, period in lag_scan(words[a:b]))
        for k, (low, high) in enumerate(zip(first[:-1], first[1:])):
            runs = sorted(found.get(k, []), key=lambda r: (r[0], r[2]))
            kept = data[offsets[k]:offsets[k + 1]].tobytes().split()
            if runs:
                stays = np.ones(high - low, bool)
                for start, length, period in runs:
                    stays[start - low + period:start - low + length] = False
                kept = [kept[i] for i in np.flatnonzero(stays)]
            yield [(s - int(low), length, period) for s, length, period in runs], b" ".join(kept).decode()


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, its ``runs`` (start, length and period in words, the first word being 0) and ``collapsed``.

    ``collapsed`` is the text with each run cut to its first period, words joined by one blank. Words are
    what blanks, tabs and line ends separate; upper and lower case differ. A text that is null or has no
    word has no run and collapses to an empty text. Repeated rows and null ids each keep their row; other
    columns are ignored.
    """
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = zip(*runs_of_texts(batch["text"])) if len(batch) else ((), ())
            rows = [[dict(zip(("start", "length", "period"), r)) for r in of_text] for of_text in runs]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(rows, run_type), pa.array(collapsed, pa.string())],
                ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the one that starts first counts, then the one with the shorter period. Without
    a run, its four columns are null.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("length"), r["start"].alias("start"), r["period"].alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(
        ",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))), "")
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.length")).alias("length"),
        "longest.period", F.expr("(-1000 * longest.length) div longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
