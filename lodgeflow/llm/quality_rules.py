"""Rule-based quality filter: a table of thresholds compiled into one projection of built-in functions.

Every measure is a count or ratio of the whole text; every rule is a row of
``RULES``. Nothing runs outside the JVM and no row is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.storage import documents

SPACE = r"[\t-\r ]"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 8

# Frequent function words of the languages that LISTED names.
STOP_WORDS = (
    "the of and to in is it that for on with as was by are this be from or an at not "
    "der die das und zu den von mit ist im des dem ein eine nicht sich auf für auch es "
    "le la les de des et un une du en que qui dans est pour par sur au pas ce "
    "el los las del y por con una para se al lo su como más"
).split()

LISTED = "(?i)^(en|de|fr|es|und)?([-_]|$)"     # language labels whose texts should hold some of them

# (measure, lowest accepted value, highest accepted value); None leaves a side open. A null measure breaks no rule.
RULES: list[tuple[str, float | None, float | None]] = [
    ("mean_word_length", 2.0, 15.0),
    ("symbols_per_word", None, 0.25),
    ("exclamations_per_word", None, 0.3),
    ("capital_ratio", None, 0.6),
    ("stop_word_ratio", 0.02, None),
    ("echo_ratio", None, 0.3),
    ("duplicate_line_ratio", None, 0.5),
]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluates value once and hands it to body, which may then use it in nested functions."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _shifted(items: Column, by: int) -> Column:
    return F.slice(items, by + 1, F.greatest(F.size(items) - by, F.lit(0)))


def repeated_words(words: Column) -> Column:
    """Words that lie in an eight-word window found at least twice in the text, the first one included."""

    def windows(codes: Column, width: int = 1) -> Column:
        """Codes of all windows, from those of windows half as wide; the last ones, cut off by the end, go."""
        if width == WINDOW:
            return F.slice(codes, 1, F.size(codes) - (WINDOW - 1))
        return _let(F.zip_with(codes, _shifted(codes, width), lambda a, b: F.xxhash64(a, b)),
                    lambda wider: windows(wider, 2 * width))

    def covered(codes: Column) -> Column:
        placed = F.array_sort(F.transform(codes, lambda code, i: F.struct(code.alias("code"), i.alias("at"))))

        def starts(rows: Column) -> Column:
            nothing = F.array(F.lit(None).cast("struct<code:bigint,at:int>"))
            before = F.concat(nothing, F.slice(rows, 1, F.size(rows) - 1))
            after = F.concat(F.slice(rows, 2, F.size(rows) - 1), nothing)
            first = F.zip_with(rows, before, lambda row, other: F.when(row["code"] == other["code"], row["at"]))
            second = F.zip_with(rows, after, lambda row, other: F.when(row["code"] == other["code"], row["at"]))
            return F.array_sort(F.filter(F.zip_with(first, second, lambda a, b: F.coalesce(a, b)), lambda at: at.isNotNull()))

        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(_let(placed, starts), start, lambda seen, at: F.struct(
            (seen["n"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("n"), at.alias("last")), lambda seen: seen["n"])

    return F.when(F.size(words) <= WINDOW, 0).otherwise(_let(_let(F.transform(words, lambda w: F.xxhash64(w)), lambda codes: windows(codes)), lambda codes: F.when(
        F.size(F.array_distinct(codes)) == F.size(codes), 0).otherwise(covered(codes))))


def _has_stop_words(lang: Column | None) -> Column:
    """Whether a text should hold stop words: its label names no other language, and half its letters are Latin."""
    latin = 2 * F.regexp_count("text", F.lit(r"\p{IsLatin}")) >= F.regexp_count("text", F.lit(r"\p{L}"))
    return latin if lang is None else F.coalesce(lang, F.lit("")).rlike(LISTED) & latin


def measured(docs: DataFrame) -> DataFrame:
    """doc_id with the counts and ratios of the text that rules look at, and the whole row as ``document``.

    The ratio of stop words is null in languages without a list of them, known by script and by ``lang`` if there is one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    cut = docs.select(F.struct("*").alias("document"), "doc_id", text.alias("text"), F.array_remove(F.split(text, SPACE + "+"), "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit("\t\x0b\f\r ")) != "")
    n_words = F.size("words")
    stops = F.size(F.filter("words", lambda w: w.isin(STOP_WORDS + [w.capitalize() for w in STOP_WORDS])))
    listed = _has_stop_words(F.col("document")["lang"] if "lang" in docs.columns else None)
    counts = cut.select(
        "document", "doc_id",
        n_words.cast("long").alias("n_words"),
        (F.length("text") - F.regexp_count("text", F.lit(SPACE))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        _let(lines, lambda rows: F.struct(
            F.size(rows).cast("long").alias("n_lines"),
            (F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"))).alias("lines"),
        _let(F.col("words"), repeated_words).cast("long").alias("n_repeat_words"),
        F.regexp_count("text", F.lit("!")).alias("exclamations"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("capitals"),
        # Where a tenth are stop words, the language is a listed one, and the letters need no count.
        _let(stops, lambda n: F.when((10 * n >= n_words) | listed, n)).alias("stops"),
        F.size(F.filter(F.zip_with("words", _shifted(F.col("words"), 1), lambda a, b: a == b), lambda x: x)).alias("echoes"),
    )
    per_word, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return counts.select(
        "document", "doc_id", "n_words", "word_chars", "n_symbols", "lines.n_dup_lines", "n_repeat_words",
        (F.col("word_chars") / per_word).alias("mean_word_length"),
        (F.col("n_symbols") / per_word).alias("symbols_per_word"),
        (F.col("exclamations") / per_word).alias("exclamations_per_word"),
        (F.col("capitals") / chars).alias("capital_ratio"),
        (F.col("stops") / per_word).alias("stop_word_ratio"),
        (F.col("echoes") / per_word).alias("echo_ratio"),
        (F.col("lines.n_dup_lines") / F.greatest("lines.n_lines", F.lit(1))).alias("duplicate_line_ratio"),
    )


def compiled(rules: list[tuple[str, float | None, float | None]]) -> Column:
    """One condition that holds when every rule does."""
    verdict = F.lit(True)
    for measure, low, high in rules:
        if low is not None:
            verdict &= F.coalesce(F.col(measure) >= low, F.lit(True))
        if high is not None:
            verdict &= F.coalesce(F.col(measure) <= high, F.lit(True))
    return verdict


def quality_verdicts(docs: DataFrame, rules: list[tuple[str, float | None, float | None]] | None = None) -> DataFrame:
    """Per document the measures, ``base_failed`` (too short or too repetitive) and ``kept``.

    A null text counts as empty, and an empty text fails. Repeated rows get a verdict each; columns
    other than doc_id and text stay as they are, within ``document``.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured(docs).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & compiled(RULES if rules is None else rules))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdicts of the whole documents table."""
    return quality_verdicts(documents(spark, root)).drop("document")
