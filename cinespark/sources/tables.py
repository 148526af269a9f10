"""Batch readers for the stored tables.

Every table is read with its declared schema, never an inferred one, so that
a file written by another tool cannot silently change a column's type.
Timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinespark import schema as S


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the table ``name`` below ``base`` with its declared schema."""
    df = spark.read.parquet(table_path(base, name))
    declared = S.TABLES.get(name)
    if declared is None:
        return df
    # Casting to the declared types keeps column order and types fixed even
    # when a writer used narrower integers.
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def read_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The stored catalogue: 23 columns, one row per appended record."""
    return read_table(spark, base, "movie_catalog")


def read_messages(spark: SparkSession, base: str) -> DataFrame:
    """All stored topic messages as a table."""
    return read_table(spark, base, "movie_messages")


def read_responses(spark: SparkSession, base: str) -> DataFrame:
    """The poller's API responses, one row per attempt."""
    return read_table(spark, base, "fetch_responses")


def read_requests(spark: SparkSession, base: str) -> DataFrame:
    """The web application's request log."""
    return read_table(spark, base, "web_requests")


def read_genres(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "genre_list")


def read_languages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "language_list")
