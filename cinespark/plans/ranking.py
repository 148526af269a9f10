"""Dense global ranking and running aggregates without a single-task window.

``row_number()`` over a window with no partitioning moves every row into one
task. These helpers split the work instead:

* :func:`global_rank` range-partitions the rows by the sort key, numbers the
  rows inside each partition, and adds the count of all rows in earlier
  partitions. Only one small row per partition meets in one place.
* :func:`running_max_before` computes, for each row, the maximum of a value
  over all earlier rows of its group, by blocks: a window inside each block
  plus the maximum of all earlier blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinespark.plans.storage import cut_lineage


def global_rank(
    df: DataFrame, order: list[Column], rank_col: str = "rank", partitions: int | None = None
) -> DataFrame:
    """``df`` with a 1-based ``rank_col`` following ``order``.

    Rows equal in every ``order`` key get distinct consecutive ranks in an
    unspecified order among themselves. A random tie-breaker spreads a large
    group of equal keys over several partitions so that no single task has
    to hold it.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_tie", F.rand(17))
    ordered = (
        keyed.repartitionByRange(n, *order, F.col("_tie"))
        .sortWithinPartitions(*order, F.col("_tie"))
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    # The partition tags and positions must be the same in both uses below,
    # so the ordered rows are stored once.
    ordered = cut_lineage(ordered)
    bounds = ordered.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    # One row per partition: a few thousand at most, whatever the data size.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bounds = bounds.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        ordered.join(F.broadcast(bounds.select("_part", "_first", "_offset")), "_part")
        .withColumn(rank_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long"))
        .drop("_tie", "_part", "_pos", "_first", "_offset")
    )


def running_max_before(
    df: DataFrame,
    group: list[str],
    order_col: str,
    value_col: str,
    out_col: str,
    block_size: int = 1 << 20,
) -> DataFrame:
    """For each row, the maximum ``value_col`` over rows of the same group
    with a smaller ``order_col`` (null when there are none).

    Rows are cut into blocks of ``block_size`` consecutive ``order_col``
    values. Within a block a window supplies the running maximum; the maxima
    of whole earlier blocks come from a small per-block table. A group as
    large as a third of the data is thus spread over many tasks.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order_col) / F.lit(block_size)))
    per_block = blocked.groupBy(*group, "_block").agg(F.max(value_col).alias("_block_max"))
    earlier_blocks = Window.partitionBy(*group).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_block = per_block.withColumn("_prior", F.max("_block_max").over(earlier_blocks)).drop(
        "_block_max"
    )
    inside = Window.partitionBy(*group, "_block").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        blocked.withColumn("_inside", F.max(value_col).over(inside))
        .join(per_block, [*group, "_block"], "left")
        .withColumn(out_col, F.greatest(F.col("_inside"), F.col("_prior")))
        .drop("_block", "_inside", "_prior")
    )
