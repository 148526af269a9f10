"""Mix document sources to target shares of words.

Every source gets a budget of words from its weight. Its documents are put in
random order by a hash of their id, running word counts are formed, and the
order is cut where the budget is used up; a budget above the source's size
takes whole passes first. The random keys are uniform, so equal ranges of
them hold about equally many documents: each range is sorted by itself, and
the ranges' totals give the running counts across ranges. No source, however
large, meets in one task, and a rerun makes the same choice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinespark.plans.storage import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"

#: Weights given to the sources in code point order, over and over.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words, and the most passes over a source.
SHARE = 1.5
MOST_PASSES = 2

#: Documents in one range of the random order, on average.
RANGE_ROWS = 4_000


def word_count(text: Column) -> Column:
    """Number of words, maximal runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Budgets of the sources, from ``source, source_size, rows``.

    Sources share ``SHARE`` of all words by weight. None gets more than
    ``MOST_PASSES`` times its size: what lies above goes to the others by
    weight. That is a common level per unit of weight at which the budgets,
    cut at their limits, add up to the total; a source is at its limit when
    filling all others to its own level would not exceed the total.
    """
    everywhere = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, WEIGHTS))
    by_level = Window.orderBy("level", "place")
    up_to = by_level.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = by_level.rowsBetween(1, Window.unboundedFollowing)
    placed = (
        sizes.withColumn("place", F.row_number().over(in_order))
        .withColumn("weight", F.element_at(weights, (F.col("place") - 1) % len(WEIGHTS) + 1).cast("double"))
        .withColumn("limit", F.col("source_size") * float(MOST_PASSES))
        .withColumn("level", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everywhere) * SHARE)
        .withColumn("filled", F.sum("limit").over(up_to))
        .withColumn("open_weight", F.coalesce(F.sum("weight").over(after), F.lit(0.0)))
        .withColumn("full", F.col("filled") + F.col("level") * F.col("open_weight") <= F.col("total"))
    )
    taken = F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everywhere)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everywhere)
    share = (F.col("total") - taken) * F.col("weight") / open_weight
    return placed.select(
        "source", "source_size", "rows", F.when(F.col("full"), F.col("limit")).otherwise(F.least(share, "limit")).alias("target")
    )


def _key(id_col: Column, seed: int) -> Column:
    """A uniform random number of 63 bits, fixed by id and seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 1)


def mix_plan(docs: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words the mix takes of each document.

    Returns one row per input row: the id, ``size``, ``source``, ``key`` (its
    place in the random order), ``source_size``, ``target``, ``passes`` (whole
    passes over the source), ``before`` (words ahead of it in the last pass),
    ``rest`` (words that the last pass takes) and ``taken``. Null texts have
    size 0, null sources form a source of their own, which is the last.
    Repeated rows count as documents of their own.
    """
    sized = cut_lineage(
        docs.select(
            F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
        )
    )
    sources = cut_lineage(
        source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")))
    )
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0))
    sources = (
        sources.withColumn("passes", passes)
        .withColumn("rest", budget - F.col("passes") * F.col("source_size"))
        .withColumn("ranges", F.ceil(F.col("rows") / RANGE_ROWS))
        .withColumnRenamed("source", "_source")
    )
    keyed = (
        sized.join(sources, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("key", _key(F.col("doc_id"), seed))
        .withColumn("range", F.floor(F.col("key") / F.lit(2.0**63) * F.col("ranges")))
    )
    earlier = Window.partitionBy("_of").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        keyed.groupBy(F.col("source").alias("_of"), F.col("range").alias("_range"))
        .agg(F.sum("size").alias("words"))
        .select("_of", "_range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("ahead"))
    )
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("ahead") + F.coalesce(F.sum("size").over(within), F.lit(0))
    last = F.least(F.col("size"), F.greatest(F.lit(0), F.col("rest") - F.col("before")))
    return (
        keyed.join(ranges, F.col("source").eqNullSafe(F.col("_of")) & (F.col("range") == F.col("_range")))
        .withColumn("before", before)
        .select(
            F.col("doc_id").alias(id_col),
            "size",
            "source",
            "key",
            "source_size",
            "target",
            "passes",
            "before",
            "rest",
            (F.col("passes") * F.col("size") + last).alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: the rows of ``docs``, repeated or left out to meet the budgets.

    Whole documents are taken: the one at the cut is in when more than half
    of it is within the budget. Where the order is cut is found from word
    counts alone, so texts are not shuffled for it.
    """
    plan = mix_plan(docs, seed, id_col, text_col, source_col)
    taken = F.col("before") + F.col("size") / 2 < F.col("rest")
    cuts = cut_lineage(
        plan.groupBy(F.col("source").alias("_source")).agg(
            F.first("passes").alias("_passes"), F.coalesce(F.max(F.when(taken, F.col("key"))), F.lit(-1)).alias("_last")
        )
    )
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
        F.col(source_col).alias("_of"),
        _key(F.col(id_col), seed).alias("_key"),
    )
    copies = F.col("_passes") + F.when(F.col("_key") <= F.col("_last"), 1).otherwise(0)
    return (
        rows.join(cuts, F.col("_of").eqNullSafe(F.col("_source")))
        .select("_row", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
        .select("_row.*")
    )
