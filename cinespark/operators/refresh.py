"""Keeping the stored recommendation lists up to date.

The serving table lies in seed buckets sized to the number of list rows. After
the catalogue changes, the lists are recomputed and compared seed by seed with
the stored ones through a digest of each list, which adds up from its rows
without gathering them. Only buckets holding a changed, added or removed list are
written anew, and all go into service together: a refresh that fails leaves the
former lists as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinespark.operators.recommend import RECOMMENDATIONS_COLUMNS
from cinespark.plans.releases import Release, in_service
from cinespark.plans.storage import bucket_count, cut_lineage, record_buckets, table_buckets


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("seed_id"), F.lit(buckets)).cast("int").alias("bucket")


def _with_bucket(lists: DataFrame, buckets: int) -> DataFrame:
    return lists.select(*RECOMMENDATIONS_COLUMNS, _bucket(buckets))


def _release(rows: DataFrame, path: str, buckets: set[str]) -> None:
    """Put stored ``rows`` into service as the new content of ``buckets``; those without rows become empty."""
    release = Release(rows.sparkSession, path)
    release.add_parts(rows, "bucket")
    release.add("empty", rows.drop("bucket").limit(0))
    release.folders |= {name: release.folders["empty"] for name in buckets - release.folders.keys()}
    release.put_in_service()


def write_lists(lists: DataFrame, path: str) -> None:
    """Store ``lists`` as the serving table at ``path``, in seed buckets
    sized to the number of list rows."""
    stored = cut_lineage(lists)
    buckets = bucket_count(stored.count())
    record_buckets(lists.sparkSession, path, buckets)
    _release(_with_bucket(stored, buckets), path, set(in_service(lists.sparkSession, path)))


def read_lists(spark: SparkSession, path: str) -> DataFrame:
    """The lists in service at ``path``."""
    folders = {table["folder"] for table in in_service(spark, path).values()}
    return spark.read.parquet(*sorted(folders)).select(*RECOMMENDATIONS_COLUMNS)


def list_digests(lists: DataFrame) -> DataFrame:
    """``seed_id, digest``: one digest per seed's whole ranked list.

    It holds the number of rows and 128 bits combined from their hashes. Hashes
    pass over nulls, so what is null is hashed as well."""
    columns = ["rank", "id", "title", "score"]
    row = [*columns, *[F.isnull(c) for c in columns]]
    halves = [F.bit_xor(F.xxhash64(F.lit(half), *row)).alias(f"half{half}") for half in (1, 2)]
    return lists.groupBy("seed_id").agg(F.struct(F.count(F.lit(1)).alias("rows"), *halves).alias("digest"))


def list_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``seed_id, change``: ``added``, ``removed`` or ``changed`` lists."""
    o = list_digests(old).withColumnRenamed("digest", "_old")
    n = list_digests(new).withColumnRenamed("digest", "_new")
    return (
        o.join(n, "seed_id", "full")
        .filter(~F.col("_old").eqNullSafe(F.col("_new")))
        .select(
            "seed_id",
            F.when(F.col("_old").isNull(), F.lit("added"))
            .when(F.col("_new").isNull(), F.lit("removed"))
            .otherwise(F.lit("changed"))
            .alias("change"),
        )
    )


def refresh_lists(spark: SparkSession, new_lists: DataFrame, path: str, changes_path: str) -> DataFrame:
    """Bring the serving table at ``path`` in line with ``new_lists``,
    writing anew only the buckets of seeds whose list changed. The changes are
    stored at ``changes_path`` and returned."""
    buckets = table_buckets(spark, path)
    # Stored once: compared with the former lists, then written.
    new_lists = cut_lineage(new_lists)
    changes = cut_lineage(list_changes(read_lists(spark, path), new_lists))
    changes.write.mode("overwrite").parquet(changes_path)
    touched = [
        r["bucket"]
        for r in changes.select(_bucket(buckets))
        .distinct()
        .collect()
    ]
    if touched:
        rows = _with_bucket(new_lists, buckets).filter(F.col("bucket").isin(touched))
        _release(rows, path, {str(bucket) for bucket in touched})
    return changes
