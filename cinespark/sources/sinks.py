"""Writing messages to a topic, and streaming sinks.

With ``format="kafka"`` the messages go to a Kafka topic through Spark's
Kafka connector (its package must be on the classpath and ``options`` must
name the servers and topic). Without a broker, a topic is a folder of
Parquet files with the same key and value columns, appended to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_messages(
    messages: DataFrame,
    path: str | None = None,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Append ``messages`` (at least ``key`` and ``value``) to a topic."""
    if format == "kafka":
        (
            messages.select("key", "value")
            .write.format("kafka")
            .options(**(options or {}))
            .save()
        )
        return
    if path is None:
        raise ValueError("a topic folder is needed unless format='kafka'")
    messages.write.mode("append").format(format).options(**(options or {})).save(path)
