"""Corpus operators against brute-force versions, exact round trips and held-out accuracy on made-up texts."""

import os
import random
import re
import zlib

import numpy as np
import pytest

from lodgeflow.llm import (embedding_duplicates, language, near_duplicates, pieces, private_data, quality_classifier,
                           quality_rules, repeated_passages, source_mix, token_files)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, vector string, terms string, n long"
RNG = random.Random(4)


def prose(n, syllables=("ka", "lo", "mi", "ru", "té", "so", "ne")):
    return " ".join("".join(RNG.choices(syllables, k=RNG.randint(1, 4))) for _ in range(n))


def changed(text, every):
    words = text.split(" ")
    return " ".join(RNG.choice("xyz") * 5 if i % every == 0 else w for i, w in enumerate(words))


BASE = prose(300)
TEXTS = [None, "", " \n\t ", "One", BASE, BASE, BASE.upper().replace("É", "é"), changed(BASE, 40), changed(BASE, 18),
         changed(BASE, 60), prose(40), prose(40) + "\n" + BASE[100:900], "x" * 1500, "ab " * 700, prose(9000), "漢字 😀 " * 9]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "ab"[i % 2], f"s{i % 3}" if i % 5 else None, "v", "t", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def components(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates(spark, docs, empty):
    sets = {}
    for i, t in enumerate(TEXTS):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    want = components(range(len(TEXTS)), lambda a, b: sets[a] and sets[b] and
                      100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    got = by_id(near_duplicates.near_duplicate_components(spark, docs))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets}
    assert near_duplicates.near_duplicate_components(spark, empty).count() == 0
    assert near_duplicates.miss_chance(0.75) < 1e-4


def test_joint_similarity_estimates():
    a, b = (np.random.default_rng(seed).integers(0, 2**63, 3000, np.uint64) for seed in (1, 2))
    b[:2000] = a[:2000]
    one, two = (near_duplicates.registers(np.unique(x))[None] for x in (a, b))
    assert near_duplicates.joint_similarity(one, one, np.array([3000]), np.array([3000]))[0, 0] == pytest.approx(1)
    assert near_duplicates.joint_similarity(one, two, np.array([3000]), np.array([3000]))[0, 0] == pytest.approx(0.5, abs=0.12)


def test_repeated_passages(spark, docs, empty):
    data = [(t or "").encode() for t in TEXTS]
    starts = {}
    for i, d in enumerate(data):
        for k in range(len(d) - 399):
            starts.setdefault(d[k:k + 400], []).append((i, k))
    gone = [np.zeros(len(d), bool) for d in data]
    for places in starts.values():
        for i, k in places if len(places) > 1 else []:
            gone[i][k:k + 400] = True
    want = {i: d for i, d in enumerate(data) if gone[i].any()}
    got = by_id(repeated_passages.repeated_passages(spark, docs))
    assert set(got) == set(want)
    for i, row in got.items():
        assert bytes(row.kept) == np.frombuffer(want[i], np.uint8)[~gone[i]].tobytes()
        assert sum(s.end - s.start for s in row.spans) == gone[i].sum()
    assert repeated_passages.repeated_passages(spark, empty).count() == 0


def test_quality_rules(spark, docs, empty):
    got = by_id(quality_rules.quality_verdicts(docs))
    for i, t in enumerate(TEXTS):
        words = WORD.findall(t or "")
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        seen = {w: windows.count(w) for w in set(windows)} if len(windows) < 2000 else {}
        if seen or not windows:
            again = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
            assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(again))
        assert got[i].document.vector == "v"
    assert not got[0].kept and not got[13].kept
    assert quality_rules.quality_verdicts(empty).count() == 0


def test_languages_without_stop_words_pass(spark):
    russian = "Вчера вечером мы долго гуляли по старому городу и говорили о том, как быстро меняется жизнь вокруг нас и наших детей"
    polish = "Wczoraj wieczorem długo spacerowaliśmy po starym mieście, rozmawiając o tym, jak szybko zmienia się życie wokół nas i naszych dzieci"
    keywords = " ".join(f"hotel{i} cheap{i} rooms{i}" for i in range(10))
    rows = [(1, russian, None), (2, russian, "ru"), (3, polish, "pl"), (4, keywords, "en"), (5, keywords, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {i: r.kept for i, r in by_id(quality_rules.quality_verdicts(table)).items()} == {
        1: True, 2: True, 3: True, 4: False, 5: False}
    assert by_id(quality_rules.quality_verdicts(table.drop("lang")))[1].kept


def test_source_mix(spark, docs, empty):
    rows = spark.createDataFrame([(i, "w " * RNG.randint(1, 300), f"s{i % 4}" if i % 9 else None) for i in range(3000)],
                                 "doc_id long, text string, source string")
    got = source_mix.copies(spark, rows).collect()
    assert sorted(got) == sorted(source_mix.copies(spark, rows.repartition(5)).collect())
    taken, target = {}, {r.source: r.target for r in got}
    for r in got:
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        assert 0 <= r.copies <= 3
    assert all(abs(taken[s] - target[s]) <= 300 for s in target)
    assert sum(target.values()) == pytest.approx(sum(r.size for r in got))
    assert source_mix.copies(spark, docs).count() == len(TEXTS)
    assert source_mix.copies(spark, empty).count() == 0


def test_private_data(spark, docs, empty):
    # Invented addresses and numbers.
    text = "Mail a.b@x.example.org, call +1 (201) 555-0199 from 10.0.0.255, card 4111 1111 1111 1111, not 10.0.0.256."
    found = [(private_data.KINDS[k], text[a:b]) for a, k, b in private_data.identifiers(text)]
    assert found == [("email", "a.b@x.example.org"), ("phone", "+1 (201) 555-0199"), ("ip", "10.0.0.255"),
                     ("card", "4111 1111 1111 1111")]
    # A nickname that only ever stands near one address gives it away; common words do not.
    rows = [(i, f"{prose(6)} wurzelsepp {prose(3)} sepp@x.example.org {prose(5)}" if i < 12 else prose(40)) for i in range(60)]
    clean = by_id(private_data.sanitised(spark, spark.createDataFrame(rows, "doc_id long, text string")))
    assert all("[term]" in clean[i].text and "[email]" in clean[i].text for i in range(12))
    assert all(clean[i].text == rows[i][1] for i in range(12, 60))
    # So does one that stands in a single text, next to an address mentioned once.
    rows = [(i, "das ist der Text von und mit der Post an die Stadt " * 3) for i in range(60)]
    rows[7] = (7, "Wurzelsepp ist in der Stadt und mit der Post an die Stadt ist der Text von Wurzelsepp an sepp@x.example.org")
    clean = by_id(private_data.sanitised(spark, spark.createDataFrame(rows, "doc_id long, text string")))
    assert clean[7].text == "[term] ist in der Stadt und mit der Post an die Stadt ist der Text von [term] an [email]"
    assert all(clean[i].text == rows[i][1] for i in range(60) if i != 7)
    # Short names, numbers and names in texts without blanks disclose as well.
    rows = [(i, "das ist der Text von und mit der Post an die Stadt " * 3 + "请联系我们的电话") for i in range(60)]
    rows[7] = (7, "Kim ist in der Stadt k@x.example.org")
    rows[8] = (8, "der Text 4711 ist an die Stadt s@x.example.org")
    rows[9] = (9, "请联系王伟 w@x.example.org")
    clean = by_id(private_data.sanitised(spark, spark.createDataFrame(rows, "doc_id long, text string")))
    assert clean[7].text.startswith("[term] ist ") and clean[8].text == "der Text [term] ist an die Stadt [email]"
    assert clean[9].text == "请联[term] [email]"
    assert private_data.sanitised(spark, docs).columns == docs.columns
    assert private_data.private_spans(spark, empty).count() == 0


def test_pieces_match_the_library(spark, docs, empty):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=pieces.default_model())
    got = by_id(pieces.with_pieces(docs, pieces.default_model()))
    assert all(got[i].ids == library.encode(t or "") and got[i].decoded == (t or "") for i, t in enumerate(TEXTS))
    assert pieces.with_pieces(empty, pieces.default_model()).count() == 0


@pytest.mark.parametrize("word", ["É", "ÀÉÎõü", "ß", "Straße,", "l'été", "don't", "a'", "ÀB!!!", "a<|", "x<|endoftext|>",
                                  "a÷b", "µ", "ªº", "e\u0301te\u0301", "les&&&", "12.5", "漢字"])
def test_words_have_the_ids_of_the_library(word):
    with open(token_files.default_vocabulary(), encoding="utf-8") as file:
        tokens = token_files.WordTokens(file.read())
    want = tokens.tokenizer.encode(word, add_special_tokens=False).ids
    assert np.frombuffer(tokens[word], f"<u{tokens.width}").tolist() == want


def test_token_files(spark, docs, empty, scratch_dir):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(token_files.default_vocabulary())
    shards, dictionary = token_files.write_token_files(docs, token_files.default_vocabulary(), os.path.join(scratch_dir, "t"))
    got, start = by_id(token_files.read_token_files(shards, dictionary)), 0
    for i, t in enumerate(TEXTS):
        ids = np.array(library.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
        assert tuple(got[i]) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    shard = shards.orderBy("first_id").first()
    assert token_files.TokenShard(shard.path, dictionary).document(shard.first_id)[-1] == token_files.END_ID
    with pytest.raises(ValueError):
        token_files.TokenShard(shard.path, b"another dictionary")
    none = token_files.write_token_files(empty, token_files.default_vocabulary(), os.path.join(scratch_dir, "e"))
    assert token_files.read_token_files(*none).count() == 0


def test_embeddings(spark):
    rng, rows = np.random.default_rng(2), []
    for group in range(40):
        centre = rng.normal(size=16)
        rows += [(len(rows) + k, (centre + rng.normal(size=16) * 0.15 * (k % 3)).tolist(), group % 3) for k in range(6)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0] * 3]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    x = {i: np.array(v, np.float32).astype(float) for i, v, label in rows if i < 1000}
    of = {i: label for i, _, label in rows}
    near = {(a, b) for a in x for b in x if a != b and of[a] == of[b]
            and x[a] @ x[b] / np.linalg.norm(x[a]) / np.linalg.norm(x[b]) >= 0.93}
    got = by_id(embedding_duplicates.embedding_components(spark, vectors), "vec_id")
    assert {i: r.n_links for i, r in got.items()} == {i: sum(a == i for a, _ in near) for i in of}
    assert all(got[a].component_id == got[b].component_id for a, b in near)
    assert embedding_duplicates.embedding_components(spark, vectors.limit(0)).count() == 0


def test_language_and_quality_on_held_out_texts(spark, docs, empty):
    kinds = {"aa": ("ka", "lo", "mi", "ru"), "bb": ("sch", "ein", "ung", "ver"), "cc": ("ção", "os", "que", "ña")}
    rows = [(i, prose(30, kinds[lang]) + ("" if i % 4 else " ### $$$ %%% ###" * 5), lang, int(i % 4 > 0))
            for i, lang in enumerate(list(kinds) * 120)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    train, test = table.where("doc_id % 5 <> 0"), table.where("doc_id % 5 = 0")
    model = language.learned(train)
    found = by_id(language.identified(test, model))
    assert sum(found[r[0]].lang_pred == r[2] for r in rows if r[0] in found) >= 0.97 * len(found)
    odd = by_id(language.identified(docs, model))
    assert [odd[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3
    judge = quality_classifier.learned(train.drop("quality"), train.select("doc_id", "quality"))
    scores = by_id(quality_classifier.scored(test, judge))
    assert sum(scores[r[0]].predicted == r[3] for r in rows if r[0] in scores) >= 0.97 * len(scores)
    assert all(0 <= r.score <= 1 for r in quality_classifier.scored(docs, judge).collect())
    assert language.identified(empty, language.learned(empty)).count() == 0
    assert quality_classifier.learned(empty, table.limit(0)).score(np.zeros(0, np.int32)) == 0.5


def test_pipeline_keeps_columns(spark, docs):
    import corpus_pipeline

    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = docs.withColumn("n_chars", docs.n)
        assert stage(spark, rows, "").columns == rows.columns


