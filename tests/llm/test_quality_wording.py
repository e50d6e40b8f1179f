"""The quality model tells texts apart by their words where marks, capitals and word lengths are the same."""

import random

from lodgeflow.llm import quality_classifier

RNG = random.Random(6)
COMMON = ["kalo", "miru", "sone", "lomi", "ruka", "neso"]


def test_words_alone_decide(spark):
    # Made-up words; a tenth of each text comes from a list of its own kind.
    lists = {0: ["paxi", "zuqo", "vewy"], 1: ["dati", "gebu", "fohe"]}
    rows = [(i, " ".join(RNG.choice(lists[i % 2] if RNG.random() < 0.1 else COMMON) for _ in range(60)) + ".", i % 2)
            for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    judge = quality_classifier.learned(table.where("doc_id % 5 <> 0").drop("quality"), table.select("doc_id", "quality"))
    scores = {r.doc_id: r.predicted for r in quality_classifier.scored(table.where("doc_id % 5 = 0"), judge).collect()}
    assert len(scores) == 120 and sum(scores[i] == i % 2 for i in scores) >= 117
