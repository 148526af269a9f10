"""Samples of labelled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted on at most.
SAMPLE_DOCUMENTS = 8_000


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept apart for judging: a quarter of all, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label_col: str, limit: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``doc_id, text, label`` of at most ``limit`` labelled documents that are not held out.

    The sample is drawn by a hash of the id, so it is random but the same in
    every run. Rows without id or label take no part; null texts are empty.
    Only the sample's ids and labels are broadcast, which ``limit`` bounds.
    """
    chosen = (
        labels.select("doc_id", F.col(label_col).cast("double").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out())
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")
