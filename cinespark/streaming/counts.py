"""Live counts over streams, by event-time period.

Late rows must still count, so no watermark drops them: the aggregations
run in complete mode and their state holds one row per period (hour or ten
minutes) and route, which grows with time covered, not with traffic.
Distinct counts first drop repeated keys with a stateful deduplication
(state keyed by the repeated key, spread over all tasks), then count.
Each micro-batch rewrites the whole current result, so a replayed batch
leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinespark.functions.columns import utc_hour_start
from cinespark.functions.parse import message_text, parse_movie
from cinespark.streaming.runner import overwrite_each_batch, start


def hourly_messages(messages: DataFrame) -> DataFrame:
    """Streaming ``hour_start, messages``: every row counts, repeats too."""
    return (
        messages.select(utc_hour_start(F.col("timestamp")).alias("hour_start"))
        .groupBy("hour_start")
        .agg(F.count(F.lit(1)).cast("long").alias("messages"))
    )


def hourly_movies(messages: DataFrame) -> DataFrame:
    """Streaming ``hour_start, movies``: distinct parsed movie ids per hour."""
    ids = messages.select(
        utc_hour_start(F.col("timestamp")).alias("hour_start"),
        parse_movie(message_text(F.col("value"))).getField("id").alias("id"),
    ).filter(F.col("id").isNotNull())
    return (
        ids.dropDuplicates(["hour_start", "id"])
        .groupBy("hour_start")
        .agg(F.count(F.lit(1)).cast("long").alias("movies"))
    )


def messages_per_hour_stream(
    messages: DataFrame, out: str, checkpoint_root: str, once: bool = False
) -> list[StreamingQuery]:
    """Keep ``<out>/messages`` and ``<out>/movies`` current per hour."""
    return [
        start(
            hourly_messages(messages),
            f"{checkpoint_root}/messages",
            mode="complete",
            sink=overwrite_each_batch(f"{out}/messages"),
            once=once,
        ),
        start(
            hourly_movies(messages),
            f"{checkpoint_root}/movies",
            mode="complete",
            sink=overwrite_each_batch(f"{out}/movies"),
            once=once,
        ),
    ]


def read_messages_per_hour(spark, out: str) -> DataFrame:
    """``hour_start, messages, movies`` from the two stored counts."""
    counts = spark.read.parquet(f"{out}/messages")
    movies = spark.read.parquet(f"{out}/movies")
    return counts.join(movies, "hour_start", "left").select(
        "hour_start", "messages", F.coalesce(F.col("movies"), F.lit(0)).cast("long").alias("movies")
    )


def route_counts(requests: DataFrame) -> DataFrame:
    """Streaming ``window_start, route, requests`` in ten-minute windows,
    each request id once."""
    return (
        requests.dropDuplicates(["request_id"])
        .groupBy(F.window("requested_at", "10 minutes").alias("w"), "route")
        .agg(F.count(F.lit(1)).cast("long").alias("requests"))
        .select(F.col("w.start").alias("window_start"), "route", "requests")
    )


def request_counts_stream(
    requests: DataFrame, out: str, checkpoint: str, once: bool = False
) -> StreamingQuery:
    """Keep ``out`` holding requests per route and ten-minute window."""
    return start(
        route_counts(requests),
        checkpoint,
        mode="complete",
        sink=overwrite_each_batch(out),
        once=once,
    )
