"""Corpus jobs: one function per job taking ``(spark, base)``.

``base`` is the folder that holds the tables as ``<name>.parquet``. Every job
reads its whole table and returns the full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinespark.llm import (
    bpe,
    exact_dedup,
    line_quality,
    mixing,
    near_dedup,
    private_data,
    quality,
    repeated_passages,
    topk,
    toxicity,
    warc,
)


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Which documents repeat another's text, and which copy stays."""
    return exact_dedup.exact_duplicates(_table(spark, base, "documents"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest others of every fiftieth vector id."""
    vectors = _table(spark, base, "embeddings")
    return topk.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    return bpe.token_digests(bpe.tokenize(_table(spark, base, "documents")))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that the training mix takes of each document."""
    plan = mixing.mix_plan(_table(spark, base, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    return quality.score_quality(_table(spark, base, "documents"), _table(spark, base, "labels"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxicity.score_toxicity(_table(spark, base, "documents"), _table(spark, base, "labels"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_dedup.near_duplicates(_table(spark, base, "documents"))


def private_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Places of personal data, and of words that give it away, in every document."""
    return private_data.span_digests(private_data.find_private_data(_table(spark, base, "documents")))


def derived_records(spark: SparkSession, base: str) -> DataFrame:
    """Metadata and plain-text records of every archived page."""
    return warc.derive(_table(spark, base, "pages"), date="2026-06-30T00:00:00Z")


def passages_removed(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages that an earlier one holds."""
    return repeated_passages.kept_digests(repeated_passages.remove_repeats(_table(spark, base, "documents")))


def line_rules(spark: SparkSession, base: str) -> DataFrame:
    """Counts of every document, and whether its lines are mostly content."""
    docs = _table(spark, base, "documents")
    judged = line_quality.judge(docs, line_quality.train(docs, _table(spark, base, "labels")))
    return judged.drop("boilerplate")
