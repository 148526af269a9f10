"""Streaming deduplication of message bodies.

Each distinct non-empty body passes once, the first time it arrives. The
state keeps a SHA-256 digest per distinct body rather than the body itself,
so it stays 32 bytes per body however large the documents are; two
different bodies sharing a digest is not a practical concern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinespark.streaming.runner import start

OUTPUT = ["key", "value", "topic", "partition", "offset", "timestamp"]


def distinct_bodies(messages: DataFrame) -> DataFrame:
    """Streaming: each distinct non-null, non-empty value once."""
    return (
        messages.filter(F.col("value").isNotNull() & (F.length("value") > 0))
        .withColumn("_digest", F.sha2(F.col("value"), 256))
        .dropDuplicates(["_digest"])
        .select(*OUTPUT)
    )


def dedupe_message_stream(
    messages: DataFrame, out: str, checkpoint: str, once: bool = False
) -> StreamingQuery:
    """Append each distinct body to ``out`` as soon as it arrives."""
    return start(distinct_bodies(messages), checkpoint, path=out, once=once)
