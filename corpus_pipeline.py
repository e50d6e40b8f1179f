"""From raw documents to a training mix in piece ids, as stages that each write a Parquet table.

Every stage takes ``(spark, docs, sf_dir)``, works on all that the stage before
it kept, and returns documents with the same columns; the last one returns ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.near_duplicates import distinct_documents as without_near_duplicates
from lodgeflow.llm.pieces import default_model, with_pieces
from lodgeflow.llm.private_data import sanitised
from lodgeflow.llm.quality_rules import quality_verdicts
from lodgeflow.llm.source_mix import mixed_documents
from lodgeflow.llm.storage import documents, stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that break a quality rule."""
    return quality_verdicts(docs).where("kept").select("document.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return without_near_duplicates(spark, docs)


def anonymous_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks personal data and the terms that disclose it."""
    return sanitised(spark, docs).withColumn("n_chars", F.length("text").cast("long"))


def weighted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each document as often as its source's target weight asks for."""
    return mixed_documents(spark, docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes every text as piece ids and decodes them again."""
    return with_pieces(docs, default_model())


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("personal data", anonymous_documents),
    ("source mix", weighted_documents),
    ("piece ids", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each one's result is written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
