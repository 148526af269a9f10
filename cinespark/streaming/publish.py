"""From the poller's responses to the movie topic, in one running job.

Every arriving response is classified once and stored by outcome: the good
bodies are the topic's messages, the others are the failure report. Both are
parts of one table that Spark's file sink commits a micro-batch at a time, so
a stop at any point leaves them in step, and a restart goes on with the next
response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinespark.operators.responses import failure_reason
from cinespark.streaming.runner import start

#: Columns that name an attempt, as far as the responses have them.
ATTEMPT = ["attempt_id", "movie_id", "attempt", "requested_at"]


def classified_messages(responses: DataFrame) -> DataFrame:
    """One row per response: what names the attempt, ``outcome`` (``ok`` or
    ``failed``) and ``reason``; ``key`` (the movie id in decimal) and
    ``value`` (the body's UTF-8 bytes) for good ones only."""
    reason = failure_reason()
    ok = reason.isNull()
    return responses.select(
        *[c for c in ATTEMPT if c in responses.columns],
        reason.alias("reason"),
        F.when(ok, F.col("movie_id").cast("string").cast("binary")).alias("key"),
        F.when(ok, F.col("body").cast("binary")).alias("value"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("failed")).alias("outcome"),
    )


def publish_responses(
    responses: DataFrame, out: str, checkpoint: str, once: bool = False
) -> StreamingQuery:
    """Publish a stream of responses, live from the poller or from its log, below ``out``."""
    return start(classified_messages(responses), checkpoint, path=out, partition_by="outcome", once=once)


def read_published(spark: SparkSession, out: str) -> DataFrame:
    """The topic: one message per good attempt."""
    return spark.read.parquet(out).where("outcome = 'ok'").drop("outcome", "reason")


def read_failures(spark: SparkSession, out: str) -> DataFrame:
    """The failure report: one row per other attempt, with its ``reason``."""
    return spark.read.parquet(out).where("outcome = 'failed'").drop("outcome", "key", "value")
