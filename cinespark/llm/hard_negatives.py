"""Hard negatives: rows of another label that are nearly as close as a positive.

All anchors meet all rows, as integer matrices. The rows are dealt out into
tiles by a hash of their ids, one to a task, and every tile meets all anchors,
a few at a time. A tile's scores come from Strassen's recursive multiplication,
which needs seven products where the plain method needs eight; only integers
are added and subtracted, so scores are exact.

The first pass keeps each anchor's best rows of its own label, the second the
best rows of other labels in the window below each of these positives. Both
keep a few rows per anchor and tile, which are merged by score, so neither a
frequent label nor the number of rows makes a group large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinespark.plans.storage import cut_lineage

#: Components are turned into integers, floor(SCALE * x), and kept within 60 bits.
SCALE = 256
LARGEST = 1 << 60

#: Rows in a tile, on average at most, and anchors multiplied with it at a time.
TILE_ROWS = 1 << 16
ANCHOR_ROWS = 64

#: Matrices of fewer rows or columns are multiplied directly.
SMALL = 32

#: A negative scores from this share of the positive's score (in percent) up to all of it.
LEAST_SHARE = 80

#: The largest score that has a place in a result of 38 digits.
DIGITS = 10**38 - 1


def direct_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Plain product of integer matrices; in doubles where these hold every sum exactly."""
    if a.dtype != object and float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2.0**53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b


def _quarters(m: np.ndarray) -> list[np.ndarray]:
    """The four quarters of a matrix, padded with zeros to even sides."""
    m = np.pad(m, [(0, side % 2) for side in m.shape])
    top, left = m.shape[0] // 2, m.shape[1] // 2
    return [m[:top, :left], m[:top, left:], m[top:, :left], m[top:, left:]]


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two integer matrices by seven recursive products of their quarters."""
    rows, columns = a.shape[0], b.shape[1]
    if min(rows, a.shape[1], columns) <= SMALL:
        return direct_product(a, b)
    a11, a12, a21, a22 = _quarters(a)
    b11, b12, b21, b22 = _quarters(b)
    m1 = strassen(a11 + a22, b11 + b22)
    m2 = strassen(a21 + a22, b11)
    m3 = strassen(a11, b12 - b22)
    m4 = strassen(a22, b21 - b11)
    m5 = strassen(a11 + a12, b22)
    m6 = strassen(a21 - a11, b11 + b12)
    m7 = strassen(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


def best_places(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest allowed scores, ties to the smaller place."""
    places = np.flatnonzero(allowed)
    if len(places) > k:
        chosen = scores[places]
        places = places[chosen >= np.partition(chosen, len(chosen) - k)[-k]]
    return places[np.argsort(-scores[places], kind="stable")[:k]]


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """One row per vector; missing components count as 0."""
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _scored(batches: Iterator[pd.DataFrame], width: int) -> Iterator[tuple]:
    """An anchor's row, the tile's ids and labels, and its scores, for every anchor.

    A partition brings the rows of its tile by rising id, then the anchors.
    """
    held, tile = [], None
    for batch in batches:
        is_anchor = batch["is_anchor"].to_numpy(bool)
        rows, anchors = batch[~is_anchor], batch[is_anchor]
        if len(rows):
            held.append((rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], width)))
        if len(anchors) and held and tile is None:
            ids, labels, vectors = map(np.concatenate, zip(*held, strict=True))
            tile, held = vectors.T, []
        for first in range(0, len(anchors) if tile is not None else 0, ANCHOR_ROWS):
            part = anchors.iloc[first : first + ANCHOR_ROWS]
            matrix, other = _matrix(part["vector"], width), tile
            # Beyond 64 bits, with room for the window's factors, count in Python's integers.
            if float(np.abs(matrix).max(initial=0)) * float(np.abs(tile).max(initial=0)) * max(width, 1) >= 2.0**55:
                matrix, other = matrix.astype(object), tile.astype(object)
            for row, scores in zip(part.itertuples(index=False), strassen(matrix, other), strict=True):
                yield row, ids, labels, scores


def _dealt(rows: DataFrame, anchors: DataFrame, tiles: int) -> DataFrame:
    """Every partition holds one tile of ``rows``, then all ``anchors``."""
    tile = F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int")
    both = rows.select(tile.alias("tile"), F.lit(False).alias("is_anchor"), "*").unionByName(
        anchors.select(F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"), F.lit(True).alias("is_anchor"), "*"),
        allowMissingColumns=True,
    )
    return both.repartitionById(tiles, "tile").sortWithinPartitions("is_anchor", "id")


def _first(found: DataFrame, owner: list[str], score: str, ident: str, k: int) -> DataFrame:
    """Each owner's ``k`` first rows by score, with their ``rank``."""
    by_score = Window.partitionBy(*owner).orderBy(F.desc(score), ident)
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)


def usable_rows(vectors: DataFrame, anchor: Column, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id, label, vector, anchor`` with integer components, one row per id."""
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    most = F.lit(float(LARGEST))
    numbers = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x * SCALE, most), -most)))
    row = F.struct(F.col(label_col).alias("label"), numbers.alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
    return (
        vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable)
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.min(row).alias("row"))
        .select("id", "row.*")
    )


def _rows(owner: int, ids: np.ndarray, scores: np.ndarray, *more: int) -> Iterator[tuple]:
    for i, score in zip(ids.tolist(), scores.tolist(), strict=True):
        yield owner, *more, i, max(-DIGITS, min(DIGITS, score))


def mine(
    vectors: DataFrame,
    anchor: Column,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """The ``k`` hardest negatives for each of the ``k`` best positives of every anchor.

    ``anchor`` is a condition that picks the anchors among ``vectors``. Scores
    are inner products of the components as integers, floor(256 * x); higher
    ones come first, ties by the smaller id. Positives are other rows of the
    anchor's label. Negatives have another label and score from 80 % of the
    positive's score up to the whole of it. Returns ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``, ranks from 1; fewer
    rows where fewer qualify.

    Rows without an id or a label, and vectors that are null or hold null or
    non-finite components, take no part. Of rows that repeat an id, the one of
    smallest label and vector counts. Missing components of shorter vectors
    count as 0, components beyond 60 bits as the nearest such number, and
    scores beyond 64 bits are given as the nearest 64-bit number.
    """
    spark = vectors.sparkSession
    rows = cut_lineage(usable_rows(vectors, anchor, id_col, vector_col, label_col))
    count, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    tiles = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-count // TILE_ROWS))
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    def positives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row, ids, labels, scores in _scored(batches, width):
            best = best_places(scores, (labels == row.label) & (ids != row.id), k)
            yield pd.DataFrame(_rows(row.id, ids[best], scores[best]), columns=["anchor", "positive", "score"])

    found = _dealt(rows, anchors, tiles).mapInPandas(positives, "anchor long, positive long, score decimal(38,0)")
    found = _first(found, ["anchor"], "score", "positive", k).groupBy("anchor").agg(
        F.collect_list(F.struct("positive", F.col("score").cast("string").alias("score"))).alias("found")
    )
    anchors = anchors.join(found, F.col("id") == F.col("anchor")).select(
        "id", "label", "vector", F.col("found.positive").alias("positives"), F.col("found.score").alias("reached")
    )

    def negatives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row, ids, labels, scores in _scored(batches, width):
            other, out = labels != row.label, []
            for positive, reached in zip(row.positives, map(int, row.reached), strict=True):
                window = other & (100 * scores >= LEAST_SHARE * reached) & (scores <= reached)
                best = best_places(scores, window, k)
                out += _rows(row.id, ids[best], scores[best], positive, reached)
            yield pd.DataFrame(out, columns=["anchor", "positive", "reached", "negative", "score"])

    schema = "anchor long, positive long, reached decimal(38,0), negative long, score decimal(38,0)"
    found = _first(_dealt(rows, anchors, tiles).mapInPandas(negatives, schema), ["anchor", "positive"], "score", "negative", k)

    def as_long(name: str) -> Column:
        return F.least(F.greatest(F.col(name), F.lit(-(2**63))), F.lit(2**63 - 1)).cast("long")

    return found.select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("negative").alias("negative_id"),
        as_long("reached").alias("positive_score"),
        as_long("score").alias("negative_score"),
    )
