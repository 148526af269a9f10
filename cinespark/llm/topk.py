"""Exact nearest vectors by inner product, in three phases with one uniform threshold.

A score is the sum of partial scores over slices of the vector. Each task
first gathers, for every query, its best entries by slice; the k-th best of
their whole scores over all tasks is a safe cutoff. An entry that reaches the
cutoff must reach an equal part of it in at least one slice, so the second
phase collects only those entries, and the third resolves their whole scores.

Queries are taken in blocks of a fixed number, which is what gets broadcast.
Each task keeps k entries per query, so what is shuffled does not depend on
how many vectors a task reads.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinespark.plans.storage import cut_lineage

#: Components are turned into integers, floor(SCALE * x).
SCALE = 256
SLICES = 2

#: Queries in a broadcast block, and queries and vectors multiplied at a time.
BLOCK_QUERIES = 16_384
TILE_QUERIES = 512
TILE_VECTORS = 4_096

LONG = np.iinfo(np.int64)


def finite_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` of the rows whose components are all present and finite, as doubles."""
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.select(F.col(id_col).alias("id"), vector.alias("vector")).where(F.col("id").isNotNull() & usable)


def to_matrix(rows: list, width: int) -> np.ndarray:
    """Integer components as doubles, one row per vector; missing components count as 0."""
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : min(width, len(row))] = row[:width]
    return np.floor(SCALE * out)


def partial_scores(vectors: np.ndarray, queries: np.ndarray) -> list[np.ndarray]:
    """Scores of each slice, vectors by queries, exact.

    Doubles hold every sum exactly below 2**53; beyond that the slices are
    multiplied as Python integers.
    """
    most = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(1, vectors.shape[1])
    if most >= 2.0**52:
        as_int = np.frompyfunc(int, 1, 1)
        vectors, queries = as_int(vectors), as_int(queries)
    parts = np.array_split(np.arange(vectors.shape[1]), SLICES)
    return [vectors[:, p] @ queries[:, p].T if len(p) else np.zeros((len(vectors), len(queries))) for p in parts]


def best(owners: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of each owner's k highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores, owners))
    owners = owners[order]
    starts = np.searchsorted(owners, owners, side="left")
    return order[np.arange(len(order)) - starts < k]


def _tiles(batches: Iterator[pd.DataFrame], queries: np.ndarray) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """First query, vector ids and partial scores of each tile."""
    for batch in batches:
        for top in range(0, len(batch), TILE_VECTORS):
            part = batch.iloc[top : top + TILE_VECTORS]
            rows = part["vector"].tolist()
            width = max(queries.shape[1], max(map(len, rows)))
            vectors, ids = to_matrix(rows, width)[:, : queries.shape[1]], part["id"].to_numpy()
            for first in range(0, len(queries), TILE_QUERIES):
                yield first, ids, partial_scores(vectors, queries[first : first + TILE_QUERIES])


def _search_block(vectors: DataFrame, block: list, k: int) -> DataFrame:
    """The k best of ``vectors`` per task for a block of query rows, exact."""
    spark = vectors.sparkSession
    width = max(len(row["vector"]) for row in block)
    shared = spark.sparkContext.broadcast(
        (np.array([row["id"] for row in block]), to_matrix([row["vector"] for row in block], width))
    )
    schema = "query long, id long, score decimal(38,0)"

    def found(owners, ids, scores, query_ids) -> pd.DataFrame:
        return pd.DataFrame({"query": query_ids[owners], "id": ids, "score": [int(s) for s in scores]})

    def keep(kept, new):
        joined = [np.concatenate(pair) for pair in zip(kept, new, strict=True)] if kept else new
        chosen = best(*joined, k)
        return [column[chosen] for column in joined]

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        query_ids, queries = shared.value
        kept = None
        for first, ids, parts in _tiles(batches, queries):
            top = min(k + 1, len(ids))
            rows = np.concatenate([np.argpartition(-p, top - 1, axis=0)[:top] for p in parts])
            columns = np.broadcast_to(np.arange(rows.shape[1]), rows.shape)
            pairs = np.unique(rows.ravel() * rows.shape[1] + columns.ravel())
            rows, columns = np.divmod(pairs, parts[0].shape[1])
            other = ids[rows] != query_ids[first + columns]
            rows, columns = rows[other], columns[other]
            kept = keep(kept, [first + columns, ids[rows], sum(p[rows, columns] for p in parts)])
        if kept:
            yield found(*kept, query_ids)

    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    cutoffs = (
        vectors.mapInPandas(gather, schema)
        .withColumn("rank", F.row_number().over(by_score))
        .where(F.col("rank") == k)
        .select("query", "score")
        .collect()
    )
    cutoff_of = spark.sparkContext.broadcast({row["query"]: int(row["score"]) for row in cutoffs})

    def resolve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        query_ids, queries = shared.value
        cutoffs = np.array([float(cutoff_of.value.get(q, -np.inf)) for q in query_ids.tolist()])
        kept = None
        for first, ids, parts in _tiles(batches, queries):
            # Doubles round huge cutoffs; a little slack keeps the test safe.
            cut = cutoffs[first : first + TILE_QUERIES] / SLICES
            cut = cut - np.where(np.isfinite(cut), np.abs(cut), 0) * 1e-12
            rows, columns = np.nonzero(reduce(np.logical_or, [p >= cut for p in parts]))
            other = ids[rows] != query_ids[first + columns]
            rows, columns = rows[other], columns[other]
            kept = keep(kept, [first + columns, ids[rows], sum(p[rows, columns] for p in parts)])
        if kept:
            yield found(*kept, query_ids)

    return vectors.mapInPandas(resolve, schema)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors of highest inner product for every query vector, exact.

    Components count as floor(256 * x). Returns ``query_id, rank, <id_col>,
    score``, ranks from 1, ties to the smaller id; fewer rows where there are
    fewer than ``k`` others. A vector is no neighbour of a query of the same
    id. Rows without an id, and vectors that are null or hold null or
    non-finite components, take no part. Of shorter vectors the missing
    components count as 0; queries that repeat an id count once. Scores
    beyond 64 bits are given as the nearest 64-bit number.
    """
    spark = vectors.sparkSession
    usable = finite_vectors(vectors, id_col, vector_col)
    wanted = finite_vectors(queries, id_col, vector_col).groupBy("id").agg(F.min("vector").alias("vector"))
    results, last = [], None
    while block := (wanted if last is None else wanted.where(F.col("id") > last)).orderBy("id").limit(BLOCK_QUERIES).collect():
        last = block[-1]["id"]
        found = _search_block(usable, block, k)
        by_score = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        results.append(cut_lineage(found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)))
        if len(block) < BLOCK_QUERIES:
            break
    if not results:
        results = [spark.createDataFrame([], "query long, id long, score decimal(38,0), rank int")]
    score = F.least(F.greatest(F.col("score"), F.lit(int(LONG.min))), F.lit(int(LONG.max))).cast("long")
    return reduce(DataFrame.unionByName, results).select(
        F.col("query").alias("query_id"), F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), score.alias("score")
    )
