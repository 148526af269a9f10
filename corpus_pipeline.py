"""From raw documents to token ids of a training mix.

``STAGES`` names the steps in order. Each takes ``(spark, docs, base)``, where
``base`` is the folder with the labels, and works on all that the step before
it kept. All but the last return rows of the same columns as ``documents``.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from cinespark.llm import bpe, exact_dedup, mixing, near_dedup, toxicity
from cinespark.plans.storage import cut_lineage


#: Texts that are handed to Python at a time; they can be long, and Spark's default of 10,000 fills a worker.
TEXTS_AT_A_TIME = 250


def small_batches(stage):
    """``stage`` with texts handed to Python in small batches, also when its result is computed later."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_A_TIME)
        return stage(spark, docs, base)

    return run_stage


@small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep documents that the clause grammar does not find toxic."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{base}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.distinct_documents(docs)


@small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_dedup.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of words."""
    return mixing.mixed_documents(docs)


@small_batches
def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document in the mix, with the text that they decode to."""
    return bpe.tokenize(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents below ``base``; each stage's result is stored for the next."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, base))
    return STAGES[-1][1](spark, docs, base)
