"""Text likelihoods on made-up texts: word counts by brute force, and what the model learns from its contexts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgeflow.llm.context_mixing import ORDERS, PREDICTORS, SLOTS, contexts, counted, symbols, text_likelihoods

RNG = random.Random(2)
SYLLABLES = ("ka", "lo", "mi", "ru", "té", "so", "ne")
COLUMNS = "doc_id long, text string, known boolean, row string, rare string, learned string"


def prose(n):
    return " ".join("".join(RNG.choices(SYLLABLES, k=RNG.randint(1, 3))) for _ in range(n)).capitalize()


def tokens(text):
    return [w.encode().lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]


@pytest.fixture(scope="module")
def scores(spark):
    texts = [None, "", " \n", "One one ONE", *[prose(RNG.randint(1, 300)) for _ in range(120)], prose(6000)]
    shuffled = "".join(RNG.sample(texts[20], len(texts[20])))
    rows = [(i or None, t, i % 5 != 2, "r", "s", "l") for i, t in enumerate(texts)]
    rows += [rows[7], (500, "x", None, "r", "s", "l"), (777, shuffled, False, "r", "s", "l")]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(4)
    return rows, text_likelihoods(spark, docs, F.col("known")).collect()


def test_words_by_brute_force(scores):
    rows, got = scores
    learned = [tokens(r[1]) for r in rows if r[2]]
    counts = Counter(t for text in learned for t in text)
    total = sum(counts.values())
    want = sorted((r[0] or 0, bool(r[2]), len(tokens(r[1])), sum(t in counts for t in tokens(r[1])), total,
                   sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens(r[1]))) for r in rows)
    found = sorted((r.doc_id or 0, r.learned, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got)
    assert [f[:5] for f in found] == [w[:5] for w in want]
    assert np.allclose([f[5] for f in found], [w[5] for w in want])


def test_model_expects_what_it_has_learned(scores):
    rows, got = scores
    by_id = {r.doc_id: r for r in got}
    held_out = [r.bits_per_byte for r in got if not r.learned and r.n_tokens > 50 and r.doc_id < 500]
    # Seven syllables of two letters and a blank or none: little more than a bit a byte, and eight without a model.
    assert max(held_out) < 2.5
    assert by_id[777].bits_per_byte > 2 * np.mean(held_out)
    assert all(r.score <= 0 for r in got)


def test_without_learned_texts(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, None)], "doc_id int, text string")
    got = {r.doc_id: r for r in text_likelihoods(spark, docs, F.lit(False)).collect()}
    assert got[1].bits_per_byte == pytest.approx(8) and got[2].n_tokens == 1 and got[2].n_known == 0
    assert text_likelihoods(spark, docs.limit(0), F.lit(True)).count() == 0


def test_every_learned_text_is_counted(spark):
    # Random letters, made up for this test: only a text that was learned itself can be foreseen.
    texts = ["".join(RNG.choices("abcdefghijklmnopqrstuvwxyz", k=400)) for _ in range(64)]
    docs = spark.createDataFrame([(i, t, known) for i, t in enumerate(texts) for known in (True, False)],
                                 "doc_id int, text string, known boolean")
    copies = [r.bits_per_byte for r in text_likelihoods(spark, docs, F.col("known")).collect() if not r.learned]
    assert len(copies) == 64 and max(copies) < 3


def test_contexts_by_brute_force():
    texts = [b"", b"a", b"Ab ab", b"", "té ab, ab.".encode(), b"ab ab ab"]
    data, starts = symbols(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    places = [slots.T.tolist() for slots in contexts(data, starts)]
    ends = [text + b"\xff" for text in texts]
    for back, found in zip((*ORDERS, None), places, strict=True):
        # Equal contexts within their own text, followed by equal bytes, share their places, and others don't.
        if back:
            seen = [(t[max(i - back, 0):i].rjust(back, b"\0"), t[i]) for t in ends for i in range(len(t))]
        else:
            seen = [(re.search(rb"(?:^|[\x00-\x3f])([^\x00-\x3f]*)$", t[:i]).group(1), t[i]) for t in ends for i in range(len(t))]
        assert len(set(seen)) == len(set(zip(seen, map(tuple, found)))) == len(set(map(tuple, found)))
    counts = np.zeros((PREDICTORS, SLOTS * 16), np.int32)
    counted(data, starts, counts)
    for row, found in zip(counts, places):
        assert {i: row[i] for i in np.flatnonzero(row)} == Counter(place for pair in found for place in pair)
