"""A Spark session configured for these jobs.

The settings are what the jobs are designed around: adaptive execution
(runtime broadcast of small sides, coalescing of small shuffle partitions,
splitting of skewed join partitions, since one title or genre can hold a
large share of all rows), UTC as the session time zone (all tables store
UTC instants), and the RocksDB state store, which keeps large streaming
deduplication state on local disk instead of the executor heap. Shared
storage for checkpoints and intermediate tables comes from the cluster's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "cinespark", master: str | None = None, **extra: str) -> SparkSession:
    """Get or create a session with :data:`SETTINGS` plus ``extra``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
