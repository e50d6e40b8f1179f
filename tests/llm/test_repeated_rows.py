"""Corpus operators on rows whose ids repeat or are null, with columns named like the operators' own."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from lodgeflow.llm import embedding_duplicates, near_duplicates, private_data, repeated_passages, source_mix, token_files

RNG = random.Random(12)
CLASHING = ["row", "document", "copies", "copy", "all_spans", "found", "id_of_row", "component_id", "size"]


def prose(n):
    return " ".join("".join(RNG.choices(("ka", "lo", "mi", "ru", "té", "so"), k=RNG.randint(1, 4))) for _ in range(n))


LONG, OTHER = prose(200), prose(150)
# Made-up texts; the address is invented.
ROWS = [(None, LONG), (1, LONG), (2, LONG), (2, LONG), (3, OTHER), (3, "wurzelsepp sepp@x.example.org"), (None, None),
        (None, OTHER[:300]), (4, prose(90)), (4, prose(90))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{k % 2}", *[7] * len(CLASHING)) for k, (i, t) in enumerate(ROWS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{c} int" for c in CLASHING)
                                 ).repartition(3)


def counted(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_near_duplicates(spark, docs):
    found = near_duplicates.near_duplicate_components(spark, docs)
    groups = counted(found, "doc_id", "component_id")
    assert groups == Counter({(None, 1): 1, (1, 1): 1, (2, 1): 2, (3, 3): 2, (None, None): 2, (4, 4): 2})
    kept = near_duplicates.distinct_documents(spark, docs)
    assert kept.columns == docs.columns
    assert counted(kept, "text") == Counter((t,) for t in {t for _, t in ROWS})
    assert found.where("kept").count() == kept.count()


def test_repeated_passages(spark, docs):
    found = repeated_passages.repeated_passages(spark, docs)
    assert counted(found, "doc_id") == Counter({(None,): 1, (1,): 1, (2,): 2})
    assert all(bytes(r.kept) == b"" for r in found.collect())


def test_source_mix(spark, docs):
    taken = source_mix.copies(spark, docs)
    assert counted(taken, "doc_id") == Counter((i,) for i, _ in ROWS)
    mix = source_mix.mixed_documents(spark, docs)
    assert mix.columns == docs.columns and mix.select("copies").distinct().collect() == [(7,)]
    assert mix.count() == sum(r["copies"] for r in taken.collect())


def test_private_data(spark, docs):
    spans = private_data.private_spans(spark, docs)
    assert sorted(len(r.found) for r in spans.collect()) == [0] * 9 + [1]
    clean = private_data.sanitised(spark, docs)
    assert clean.columns == docs.columns
    assert counted(clean, "doc_id", "text") == Counter(
        (i, "[term] [email]" if t and "@" in t else t) for i, t in ROWS)


def test_token_files(spark, docs, scratch_dir):
    files = token_files.write_token_files(docs, token_files.default_vocabulary(), os.path.join(scratch_dir, "t"))
    assert counted(token_files.read_token_files(*files), "doc_id") == Counter((i,) for i, _ in ROWS)


def test_embeddings_of_two_lengths(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (1, [1.0, 0.0, 0.0]), (None, [1.0, 0.1, 0.0]), (5, [0.0, 1.0, 0.0]), (6, [1.0, 0.0]), (7, [2.0, 0.0]),
            (None, None), (8, [1.0])]
    table = spark.createDataFrame([(i, v, "a", 0, 0) for i, v in rows],
                                  "vec_id long, embedding array<float>, label string, row int, component int")
    found = embedding_duplicates.embedding_components(spark, table)
    assert counted(found, "vec_id", "n_links", "component_id") == Counter(
        {(1, 2, 1): 2, (None, 2, 1): 1, (5, 0, 5): 1, (6, 1, 6): 1, (7, 1, 6): 1, (None, 0, None): 1, (8, 0, 8): 1})
    assert found.where("kept").count() == 5


@pytest.mark.parametrize("directions,spread", [(3, 0.45), (256, 0.26)])
def test_links_between_many_lists_are_found(spark, directions, spread):
    """Vectors of 256 dimensions that differ along few directions or along all of them."""
    rng = np.random.default_rng(directions)
    basis = np.linalg.qr(rng.normal(size=(256, directions)))[0]
    centres = rng.normal(size=(60, 256)) + 2
    centres = np.repeat(centres, 270, axis=0) / np.linalg.norm(centres, axis=1).repeat(270)[:, None]
    x = (centres + rng.normal(size=(len(centres), directions)) @ basis.T * spread / np.sqrt(directions)).astype(np.float32)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    want = np.concatenate([(unit[a:a + 1000] @ unit.T >= 0.93).sum(axis=1) for a in range(0, len(unit), 1000)]) - 1
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<float>, label int")
    found = embedding_duplicates.embedding_components(spark, table.repartition(8))
    links = {r.vec_id: r.n_links for r in found.collect()}
    assert sum(links.values()) >= 0.999 * want.sum() > 0
    assert all(links[i] <= n for i, n in enumerate(want))
