"""Where jobs keep their tables, checkpoints and stream state.

Everything a job writes goes below one shared folder that every executor can
reach. That folder is the session's ``spark.checkpoint.dir``; a cluster names
it in its configuration. Each run takes a fresh, uniquely named subfolder so
that reruns and concurrent jobs never overwrite one another's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a machine-local fallback would break
    on a cluster, where executors cannot see the driver's disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name`` below the shared root."""
    return f"{checkpoint_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, **options: str) -> DataFrame:
    """Materialise ``df`` reliably so later stages and retries reuse it.

    The rows are written once as a Parquet table below the shared folder and
    read back, which ends the plan there. Unlike a cache or a local
    checkpoint, the table survives the loss of the executor that computed
    it; unlike ``DataFrame.checkpoint`` it computes ``df`` only once.
    ``options`` go to the writer.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/lineage/{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing a previous run's output,
    and return the written table read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


# A table kept in id buckets has at least MIN_BUCKETS of them and about
# ROWS_PER_BUCKET rows in each, so rewriting the buckets a change touches
# costs a bounded amount per bucket however large the table grows. The count
# is fixed when the table is written whole and kept inside its folder in
# ``_layout``, which reads of the table skip (Spark ignores names starting
# with an underscore).
MIN_BUCKETS = 64
ROWS_PER_BUCKET = 1_000_000


def bucket_count(rows: int) -> int:
    """Buckets for a table of ``rows`` rows."""
    return max(MIN_BUCKETS, -(-rows // ROWS_PER_BUCKET))


def record_buckets(spark: SparkSession, table: str, buckets: int) -> None:
    """Keep the bucket count with the table at ``table``."""
    spark.createDataFrame([(buckets,)], "buckets int").write.mode("overwrite").parquet(
        f"{table}/_layout"
    )


def table_buckets(spark: SparkSession, table: str) -> int:
    """The bucket count kept with the table at ``table``."""
    return spark.read.parquet(f"{table}/_layout").first()["buckets"]
