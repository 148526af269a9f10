"""The tables that the web application reads, built together from one catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinespark.operators.browse import browse_ranking
from cinespark.operators.cards import movie_cards
from cinespark.operators.catalog import title_index, upsert_catalog
from cinespark.operators.recommend import recommend_all
from cinespark.plans.releases import Release, in_service

#: Each serving table by the function that builds it from the catalogue.
SERVING_TABLES = {
    "title_index": title_index,
    "browse_ranking": browse_ranking,
    "movie_cards": movie_cards,
    "recommendations": recommend_all,
}


def release_serving_tables(catalog: DataFrame, messages: DataFrame, root: str) -> None:
    """Merge new messages into the catalogue, rebuild every serving table, and put all into service below ``root``.

    The merged catalogue is stored first and every other table is built from
    it. If any table fails, the former release stays in service."""
    release = Release(catalog.sparkSession, root)
    merged = release.add("catalog", upsert_catalog(catalog, messages))
    for name, build in SERVING_TABLES.items():
        release.add(name, build(merged))
    release.put_in_service()


def released_rows(spark: SparkSession, root: str) -> DataFrame:
    """``table_name, rows`` of the release in service."""
    counts = [(name, spark.read.parquet(table["folder"]).count()) for name, table in in_service(spark, root).items()]
    return spark.createDataFrame(counts, "table_name string, rows long")
