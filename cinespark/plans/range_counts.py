"""Counting the points below many corners without comparing each with each.

A point counts for a corner when it comes no later in a first order (groups,
then ``x``) and its ``y`` is no larger. Both kinds of rows are cut into strips
of bounded size twice: by the first order, then by ``y``. For each corner, the
points of its own strips are counted inside the tasks that hold them, and all
others come from a small table of sums over pairs of strips. Work therefore
grows with the number of rows, not with the number of points that corners see.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinespark.plans.storage import cut_lineage

# A strip is held by one task as a few arrays of this length.
ROWS_PER_STRIP = 125_000

# Corners at these values lie below all points and above all points.
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def earlier_weight(value: np.ndarray, weight: np.ndarray, corner: np.ndarray) -> np.ndarray:
    """For each row, the weight of all rows before it whose value is no larger.

    Rows start as one block sorted by value. Each step halves the blocks by
    position, keeps them sorted, and gives the rows of a right half the weight
    of the smaller rows in its left half."""
    n = len(value)
    total = np.zeros(n, dtype="int64")
    rows = np.lexsort((corner, value))
    place = np.arange(n)
    size = 1 << max(n - 1, 0).bit_length()
    while size > 1:
        half = size // 2
        start = place & -size
        right = (rows & half) != 0
        left_weight = np.where(right, 0, weight[rows])
        before = np.cumsum(left_weight) - left_weight
        total[rows[right]] += (before - before[start])[right]
        rights = np.cumsum(right) - right
        rights -= rights[start]
        moved = np.empty_like(rows)
        moved[np.where(right, start + half + rights, place - rights)] = rows
        rows, size = moved, half
    return total


def _count_inside(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add to ``seen`` what each corner of one strip sees of the points in it."""
    held = list(batches)
    if held:
        strip = pd.concat(held, ignore_index=True)
        corner = strip["corner"].to_numpy()
        strip["seen"] += np.where(
            corner, earlier_weight(strip["value"].to_numpy(), strip["weight"].to_numpy(), corner), 0
        )
        yield strip.drop(columns="value")


def _in_strips(rows: DataFrame, order: list[str], value: F.Column, strip: str) -> tuple[DataFrame, int]:
    """``rows`` cut into strips by ``order``, each counted by itself, and the number of strips."""
    strips = -(-rows.count() // ROWS_PER_STRIP) or 1
    kept = [c for c in ("key", "factor", "corner", "weight", "seen", "y", "first_strip") if c in rows.columns]
    cut = (
        rows.repartitionByRange(strips, *order)
        .sortWithinPartitions(*order)
        .select(*kept, F.spark_partition_id().alias(strip), value.alias("value"))
    )
    counted = cut.mapInPandas(_count_inside, cut.drop("value").schema)
    return cut_lineage(counted), strips


def weigh_corners(points: DataFrame, corners: DataFrame, groups: list[str]) -> DataFrame:
    """``key, total``: for each key, the sum over its corners of ``factor``
    times the weight of the points below the corner.

    ``points`` has the columns of ``groups`` and ``x, y, weight``; ``corners``
    those and ``x, y, key, factor``. Points of earlier groups lie below a
    corner too, so the factors of a key must add up to 0 for every group and
    ``y``. Points must differ in group, ``x`` or ``y``."""
    none = F.lit(0).cast("long")
    rows = cut_lineage(
        points.select(
            *groups, "x", "y", "weight", none.alias("key"), none.alias("factor"),
            F.lit(False).alias("corner"), none.alias("seen"),
        ).unionByName(
            corners.select(
                *groups, "x", "y", none.alias("weight"), "key", F.col("factor").cast("long"),
                F.lit(True).alias("corner"), none.alias("seen"),
            )
        )
    )
    # The key comes last to part rows that are equal otherwise.
    first, firsts = _in_strips(rows, [*groups, "x", "corner", "y", "key"], F.col("y"), "first_strip")
    merged = (
        first.filter(~F.col("corner"))
        .groupBy("y", "first_strip")
        .agg(F.sum("weight").alias("weight"))
        .select(
            none.alias("key"), none.alias("factor"), F.lit(False).alias("corner"),
            "weight", none.alias("seen"), "y", "first_strip",
        )
        .unionByName(first.filter("corner"))
    )
    # Only points of earlier strips are left to count.
    earlier = F.col("first_strip") - F.col("corner").cast("int")
    both, seconds = _in_strips(merged, ["y", "corner", "first_strip", "key"], earlier, "second_strip")
    sums = both.filter(~F.col("corner")).groupBy("first_strip", "second_strip").agg(F.sum("weight").alias("_sum"))
    along = Window.partitionBy("second_strip").orderBy("first_strip").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("first_strip").orderBy("second_strip").rowsBetween(Window.unboundedPreceding, -1)
    grid = (
        points.sparkSession.range(firsts * seconds)
        .select(
            (F.col("id") % firsts).cast("int").alias("first_strip"),
            F.floor(F.col("id") / firsts).cast("int").alias("second_strip"),
        )
        .join(sums, ["first_strip", "second_strip"], "left")
        .withColumn("_sum", F.sum("_sum").over(along))
        .withColumn("_before", F.coalesce(F.sum("_sum").over(across), none))
        .drop("_sum")
    )
    return (
        both.filter("corner")
        .join(grid, ["first_strip", "second_strip"])
        .groupBy("key")
        .agg(F.sum(F.col("factor") * (F.col("seen") + F.col("_before"))).alias("total"))
    )
