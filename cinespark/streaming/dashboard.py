"""The five chart tables, kept current while messages stream in.

Arriving messages are parsed and flattened as the catalogue ingest does,
then:

* release periods, genres and languages are streaming aggregations in
  complete mode; their state is one row per period, genre or language.
  Genre ratings keep the sum and count of ratings so that the mean can be
  finished when read; language shares are finished when read as well;
* the ten most popular and most voted rows cannot be kept by a streaming
  sort, so each micro-batch merges its own top ten with the stored top ten
  (the top ten of a union is within the union of the top tens).

Every chart has its own query and checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinespark.functions.columns import distinct_names, release_day
from cinespark.functions.parse import messages_to_catalog
from cinespark.operators.insights import _top_rows
from cinespark.plans.releases import Release, in_service
from cinespark.streaming.runner import overwrite_each_batch, start


def _release_counts(rows: DataFrame) -> DataFrame:
    day = release_day(F.col("release_date"))
    return (
        rows.select(F.trunc(day, "year").alias("period"))
        .filter(F.col("period").isNotNull())
        .groupBy("period")
        .agg(F.count(F.lit(1)).cast("long").alias("movies"))
    )


def _genre_sums(rows: DataFrame) -> DataFrame:
    return (
        rows.select(F.explode(distinct_names(F.col("genres_name"))).alias("genre"), "vote_average")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).cast("long").alias("movies"),
            F.sum("vote_average").alias("rating_sum"),
            F.count("vote_average").alias("rated"),
        )
    )


def _language_counts(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(F.col("original_language").isNotNull())
        .groupBy(F.col("original_language").alias("language"))
        .agg(F.count(F.lit(1)).cast("long").alias("movies"))
    )


def _merge_top(path: str, value: str, n: int = 10) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function keeping the top ``n`` rows by ``value`` in
    service at ``path``, tagged with the last batch merged into it. A replayed
    batch finds its own tag and changes nothing; a batch that fails leaves the
    former list."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = in_service(spark, path).get("top")
        if stored is not None and stored["tag"] >= batch_id:
            return
        candidates = _top_rows(batch, value, n).drop("rank")
        if stored is not None:
            candidates = candidates.unionByName(spark.read.parquet(stored["folder"]).select("id", "title", value))
        release = Release(spark, path)
        release.add("top", _top_rows(candidates, value, n))
        release.put_in_service(tag=batch_id)

    return merge


def live_dashboard(
    spark: SparkSession, messages: DataFrame, out: str, checkpoint_root: str, once: bool = False
) -> list[StreamingQuery]:
    """Start the five chart queries writing below ``out``."""
    rows = messages_to_catalog(messages)
    aggregates = {
        "release_distribution": _release_counts(rows),
        "genre_ratings": _genre_sums(rows),
        "language_distribution": _language_counts(rows),
    }
    queries = [
        start(
            df,
            f"{checkpoint_root}/{name}",
            mode="complete",
            sink=overwrite_each_batch(f"{out}/{name}"),
            once=once,
        )
        for name, df in aggregates.items()
    ]
    for name, value in (("top_popular", "popularity"), ("top_voted", "vote_count")):
        queries.append(
            start(
                rows.select("id", "title", value),
                f"{checkpoint_root}/{name}",
                sink=_merge_top(f"{out}/{name}", value),
                once=once,
            )
        )
    return queries


def read_dashboard(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The five chart tables as of the last completed micro-batch."""
    genres = spark.read.parquet(f"{out}/genre_ratings").select(
        "genre",
        "movies",
        (F.col("rating_sum") / F.when(F.col("rated") > 0, F.col("rated"))).alias("avg_rating"),
    )
    languages = spark.read.parquet(f"{out}/language_distribution")
    total = languages.agg(F.sum("movies")).first()[0] or 0
    languages = languages.withColumn(
        "share", (F.col("movies") / F.lit(float(total) if total else None)).cast("double")
    )
    tables = {
        "release_distribution": spark.read.parquet(f"{out}/release_distribution"),
        "genre_ratings": genres,
        "language_distribution": languages,
    }
    for name in ("top_popular", "top_voted"):
        stored = in_service(spark, f"{out}/{name}").get("top")
        if stored is not None:
            tables[name] = spark.read.parquet(stored["folder"])
    return tables


def dashboard_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """The chart tables in one long table: ``chart, label, movies, value``
    (value: mean rating, share, popularity or votes as the chart has it)."""
    parts = [
        tables["release_distribution"].select(
            F.lit("release_distribution").alias("chart"),
            F.col("period").cast("string").alias("label"),
            "movies",
            F.lit(None).cast("double").alias("value"),
        ),
        tables["genre_ratings"].select(
            F.lit("genre_ratings").alias("chart"),
            F.col("genre").alias("label"),
            "movies",
            F.col("avg_rating").alias("value"),
        ),
        tables["language_distribution"].select(
            F.lit("language_distribution").alias("chart"),
            F.col("language").alias("label"),
            "movies",
            F.col("share").alias("value"),
        ),
    ]
    for name, value in (("top_popular", "popularity"), ("top_voted", "vote_count")):
        if name in tables:
            parts.append(
                tables[name].select(
                    F.lit(name).alias("chart"),
                    F.concat_ws(":", F.col("rank").cast("string"), F.col("id").cast("string")).alias(
                        "label"
                    ),
                    F.lit(None).cast("long").alias("movies"),
                    F.col(value).cast("double").alias("value"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
