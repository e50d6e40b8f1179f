"""Personal data: direct identifiers by pattern, and the terms that give them away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Sanitising these alone can leave a nickname or project name next to them that
identifies the same person. So the corpus itself is asked how much a term tells
about an entity: the pointwise mutual information between the two, as a share
of the entity's own information. A term that stands near an entity and hardly
ever in texts without it discloses the entity and is masked too.

A single mention counts: a nickname found in one text only, next to an address,
leads to that address as surely as one found in a thousand. Where a term stands
near an entity, all its places in that text count as shared with the entity.

Every word can be a term, short names and numbers too. Chinese and Japanese are
written without blanks, so there each pair of neighbouring characters counts as one.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.storage import Rows, documents, stored

KINDS = ("email", "ip", "card", "phone", "term")
REACH = 8                # words on either side of an entity that count as its context
DISCLOSURE = 0.95        # share of an entity's information from which a term discloses it
SLOTS = 1 << 22          # size of the table that preselects words when disclosing terms are located

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Vowel signs and accents that are characters of their own, and the joiners within words.
_MARKS = "".join(c for c in map(chr, range(0x300, 0x10000)) if unicodedata.category(c)[0] == "M") + "\u200c\u200d"
_UNSPACED = "\u3005\u3041-\u3096\u30a1-\u30fa\u30fc\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORD = re.compile(rf"[\w{_MARKS}]+")
_ANY_UNSPACED = re.compile(f"[{_UNSPACED}]")
_WORD_OR_PAIR = re.compile(
    rf"(?:(?![{_UNSPACED}])[\w{_MARKS}])+|(?<![{_UNSPACED}])[{_UNSPACED}](?![{_UNSPACED}])|(?=([{_UNSPACED}]{{2}}))")
_PART = re.compile(rf"[{_UNSPACED}]{{1,2}}|[^\s{_UNSPACED}]+")
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Looks from each @ to both sides, so that long runs of letters cost one step each."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at - (len(text[free:at]) - len(text[free:at].rstrip(_LOCAL)))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """(start, index in KINDS, end) of all direct identifiers, in order."""
    found = [(a, 0, b) for a, b in emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m.group().replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c in "0123456789" for c in m.group()) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def places(text: str) -> list[tuple[int, int]]:
    """(start, end) of all words; pairs of characters overlap."""
    text = text.replace("_", " ")
    if text.isascii() or not _ANY_UNSPACED.search(text):
        return [m.span() for m in _WORD.finditer(text)]
    return [m.span(1) if m.group(1) else m.span() for m in _WORD_OR_PAIR.finditer(text)]


def words(text: str) -> list[str]:
    text = text.lower()
    if text.isascii() or not _ANY_UNSPACED.search(text):
        return _WORD.findall(text.replace("_", " "))
    return [text[a:b] for a, b in places(text)]


def without(text: str, found: list[tuple[int, int, int]]) -> str:
    """The text with blanks in place of its identifiers."""
    parts, at = [], 0
    for start, _, end in found:
        parts += [text[at:start], " " * (end - max(start, at))]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def context(text: str, start: int, end: int) -> set[str]:
    """The terms within REACH words of a span."""
    before = [m.start() for m in _PART.finditer(text, max(0, start - 20 * REACH), start)][-REACH:]
    after = [m.end() for m in _PART.finditer(text, end, end + 20 * REACH)][:REACH]
    return {*words(text[before[0]:start] if before else ""), *words(text[end:after[-1]] if after else "")}


def surroundings(text: str, found: list[tuple[int, int, int]]) -> list[dict]:
    """For each entity of a text its mentions, and the terms near any of them with their number in the whole text."""
    if not found:
        return []
    counts, plain, near = Counter(words(text)), without(text, found), {}
    for a, kind, b in found:
        value = f"{kind}:{re.sub(r'[^0-9a-z@.]', '', text[a:b].lower())}".encode()
        entity = near.setdefault(zlib.crc32(value) << 31 | zlib.crc32(value[::-1]) >> 1, [0, set()])
        entity[0] += 1
        entity[1] |= context(plain, a, b)
    return [{"entity": entity, "mentions": n, "terms": [{"term": t, "n": counts[t]} for t in sorted(terms) if t in counts]}
            for entity, (n, terms) in near.items()]


def detected(docs: DataFrame) -> DataFrame:
    """Per document its direct identifiers, word count, and the surroundings of each entity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
        near_type = pa.list_(pa.struct([("entity", pa.int64()), ("mentions", pa.int64()), (
            "terms", pa.list_(pa.struct([("term", pa.string()), ("n", pa.int64())])))]))
        for batch in batches:
            spans, near, blanks = [], [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                found = identifiers(text)
                spans.append([{"start": a, "kind": k, "end": b} for a, k, b in found])
                near.append(surroundings(text, found))
                blanks.append(text.count(" ") + text.count("\n") + 1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(spans, spans_type), pa.array(near, near_type),
                 pa.array(blanks, pa.int64())], ["doc_id", "found", "near", "n_words"])

    return docs.select("doc_id", "text").mapInArrow(run, (
        f"doc_id long, found {_SPANS}, "
        "near array<struct<entity:long,mentions:long,terms:array<struct<term:string,n:long>>>>, n_words long"))


def term_counts(docs: DataFrame) -> DataFrame:
    """How often each term stands in the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for value in batch["text"]:
                counts.update(words(value.as_py() or ""))
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["term", "n"])

    return docs.select("text").mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n").alias("n_term"))


def disclosing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The terms that disclose some entity of the corpus."""
    near = found.select(F.explode("near").alias("c")).select("c.*")
    entities = near.groupBy("entity").agg(F.sum("mentions").alias("n_entity"))
    shared = near.select("entity", F.explode("terms").alias("t")).groupBy("entity", "t.term").agg(F.sum("t.n").alias("n_both"))
    # log(n_both n_all / (n_entity n_term)) >= DISCLOSURE log(n_all / n_entity), solved for n_term: then only
    # the entity that a term tells most about matters, and frequent words keep one row each.
    strength = shared.join(entities, "entity").groupBy("term").agg(
        F.max(F.log("n_both") - (1 - DISCLOSURE) * F.log("n_entity")).alias("strength"))
    total = found.agg(F.sum("n_words").alias("n_all"))
    return term_counts(docs).join(strength, "term").crossJoin(F.broadcast(total)).where(
        F.log("n_term") <= F.col("strength") + (1 - DISCLOSURE) * F.log("n_all")).select("term")


def term_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Where the given terms stand in their documents.

    A table of fixed size preselects the words, so that neither the texts nor all their words are shuffled.
    """
    slots = terms.select((F.crc32(F.col("term").cast("binary")) % SLOTS).alias("slot")).distinct().toArrow()["slot"]
    table = np.zeros(SLOTS, np.uint8)
    table[slots.to_numpy()] = 1
    marked = table.tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = value.as_py() or ""
                wanted = {w for w in set(words(text)) if marked[zlib.crc32(w.encode()) % SLOTS]}
                if wanted:
                    rows += [(doc_id, text[a:b].lower(), a, b) for a, b in places(text) if text[a:b].lower() in wanted]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.string(), pa.int32(), pa.int32()))],
                ["doc_id", "term", "start", "end"])

    located = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, term string, start int, end int")
    return located.join(terms, "term", "left_semi").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", F.lit(4).alias("kind"), "end")).alias("more"))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.concat_ws(",", F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))))


def private_spans(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, direct identifiers (``found``) and these with disclosing terms (``all_spans``).

    Positions are code points, end exclusive. A null text counts as empty and has no spans; copies of a
    text all get theirs, also where ids repeat or are null. Other columns of docs are ignored.
    """
    rows = Rows(spark, docs)
    return rows.with_ids(_spans(spark, rows.columns("text")))


def _spans(spark: SparkSession, docs: DataFrame) -> DataFrame:
    found = stored(spark, detected(docs), "identifiers")
    more = term_spans(docs, stored(spark, disclosing_terms(docs, found), "disclosing-terms"))
    return found.join(more, "doc_id", "left").select(
        "doc_id", "found", F.concat("found", F.coalesce("more", F.array().cast(_SPANS))).alias("all_spans"))


def sanitised(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with every span replaced by the name of its kind, such as ``[email]``."""

    @F.udf("string")
    def masked(text: str, spans: list) -> str:
        if not spans:
            return text
        parts, at = [], 0
        for start, kind, end in sorted(spans):
            if start >= at:
                parts += [text[at:start], f"[{KINDS[kind]}]"]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    rows = Rows(spark, docs)
    spans = _spans(spark, rows.columns("text")).where(F.size("all_spans") > 0).select(F.col("doc_id").alias("row"), "all_spans")
    text = F.col("document.text")
    clean = F.when(F.col("all_spans").isNull(), text).otherwise(masked(text, "all_spans"))
    return rows.table.join(spans, "row", "left").select(F.col("document").withField("text", clean).alias("document")).select(
        "document.*")


def _of_kind(kind: int):
    return lambda span: span["kind"] == kind


def private_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in the whole documents table: counts by kind, and spans as text."""
    spans = private_spans(spark, documents(spark, root))
    counts = [F.size(F.filter("found", _of_kind(k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(4)]
    return spans.select("doc_id", *counts, F.sha2(_listed(F.col("found")), 256).alias("base_sha256"),
                        _listed(F.col("all_spans")).alias("spans"))
