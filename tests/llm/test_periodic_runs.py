"""Periodic runs against a scan of every lag, on made-up word sequences."""

import random
import re

from lodgeflow.llm.periodic_runs import periodic_runs, run_summary

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RNG = random.Random(8)


def runs_by_brute_force(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            inside = any(s <= start and start + length <= s + n for s, n, p in found if p < q)
            if end > start and length >= max(6, 4 * q) and not inside:
                found.append((start, length, q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def mixed(n, names):
    """Words drawn at random, with repeats of random periods in between."""
    words = []
    while len(words) < n:
        words += RNG.choices(names, k=RNG.randint(0, 12))
        unit = RNG.choices(names, k=RNG.randint(1, 7))
        words += (unit * RNG.randint(1, 7))[:RNG.randint(1, 40)]
    return " ".join(words)


TEXTS = [None, "", " \n\t", "a a a a a", "a a a a a a", "A a A a A a A a", "a b\na b\ta b  a b", "a b a b a b a",
         "abababc " * 4, "a b a b a b c " * 5, "a " * 4000, "x " + "a b c " * 30 + "a b a b a b a b", "é\u00a0b c " * 9,
         *[mixed(RNG.randint(1, 400), "abcdefgh"[:k]) for k in (1, 2, 2, 2, 3, 3, 4, 5, 8) for _ in range(12)]]


def test_runs_equal_brute_force(spark):
    rows = [(i if i else None, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, runs string").repartition(3)
    got = periodic_runs(docs).collect()
    assert len(got) == len(rows) + 1
    for row in got:
        words = WORD.findall(TEXTS[row.doc_id or 0] or "")
        want = runs_by_brute_force(words)
        assert [tuple(r) for r in row.runs] == want
        repeats = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeats)


def test_summary_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a x b b b b b b"), (2, "a b c " * 5 + "a"), (3, None)], "doc_id int, text string")
    got = {r.doc_id: tuple(r)[1:6] for r in run_summary(docs).collect()}
    assert got == {1: (2, 0, 6, 1, 6000), 2: (1, 0, 16, 3, 5333), 3: (0, None, None, None, None)}
    assert run_summary(docs.limit(0)).count() == 0
