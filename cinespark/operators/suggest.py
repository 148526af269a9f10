"""Did you mean: the closest known title for one that found no movie.

Titles are close when at most two code points must be inserted, deleted or
replaced. No title is compared with all others. A known title is cut into four
pieces; two edits touch two of them at most, so a close title holds the other
two unchanged, shifted by two places at most. Every pair of pieces, with the
title's length, is a key of an index, and a requested title looks up the pairs
it could hold. Together two pieces are half a title, so few titles share a key,
and only those are compared.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinespark.operators.catalog import title_index
from cinespark.operators.requests import loose_key, unresolved_titles

#: Edits between close titles at most, and pieces of a known title.
EDITS = 2
PIECES = EDITS + 2


def _piece(text: Column, length: Column, piece: int, shift: int = 0) -> Column:
    """The ``piece``-th part of a title of ``length`` code points, read ``shift`` places further on."""
    first, stop = F.floor(length * piece / PIECES), F.floor(length * (piece + 1) / PIECES)
    place = first + shift
    inside = (place >= 0) & (place + stop - first <= F.char_length(text))
    return F.when(inside, F.substring(text, (place + 1).cast("int"), (stop - first).cast("int")))


def _keys(text: Column, shifts: list[tuple[int, int, int]]) -> Column:
    """Keys of a title under each (surplus length, shift of the first piece, shift of the second)."""
    keys = []
    for (one, other), (surplus, first, second) in product(combinations(range(PIECES), 2), shifts):
        length = F.char_length(text) - surplus
        parts = _piece(text, length, one, first), _piece(text, length, other, second)
        held = parts[0].isNotNull() & parts[1].isNotNull()
        keys.append(F.when(held, F.xxhash64(length, F.lit(one), F.lit(other), *parts)))
    return F.explode(F.array_distinct(F.array_compact(F.array(*keys))))


def _shifts() -> list[tuple[int, int, int]]:
    """Every way in which the edits before, between and after two pieces can move them."""
    near = range(-EDITS, EDITS + 1)
    return [(d, a, b) for d, a, b in product(near, near, near) if abs(a) + abs(b - a) + abs(d - b) <= EDITS]


def suggest_titles(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """``title, suggestion, seed_id, distance`` for requested titles that no movie has exactly.

    Both sides are compared without white space at their ends and in lower
    case. A known title is close at distance 0, or at up to 2 edits if these
    are fewer than half the requested title's code points. Of close titles the
    nearest counts, then the lowest ``seed_id``, then the first by code point.
    """
    asked = unresolved_titles(requests, catalog).select("title", loose_key(F.col("title")).alias("asked"))
    known = title_index(catalog).groupBy(loose_key(F.col("title")).alias("known")).agg(
        F.min(F.struct("seed_id", F.col("title").alias("suggestion"))).alias("movie")
    )
    same = asked.select("asked").distinct().join(known, F.col("asked") == F.col("known")).select(
        "asked", F.struct(F.lit(0).alias("distance"), "movie").alias("best")
    )
    distance = F.levenshtein("asked", "known", EDITS)
    near = (
        asked.select("asked").distinct()
        .where(F.char_length("asked") > 2)
        .join(same.select("asked"), "asked", "left_anti")
        .select("asked", _keys(F.col("asked"), _shifts()).alias("key"))
        .join(known.select("known", "movie", _keys(F.col("known"), [(0, 0, 0)]).alias("key")), "key")
        .withColumn("distance", distance)
        .where((F.col("distance") >= 0) & (2 * F.col("distance") < F.char_length("asked")))
        .groupBy("asked")
        .agg(F.min(F.struct("distance", "movie")).alias("best"))
    )
    return asked.join(same.unionByName(near), "asked").select(
        "title",
        F.col("best.movie.suggestion").alias("suggestion"),
        F.col("best.movie.seed_id").alias("seed_id"),
        F.col("best.distance").cast("long").alias("distance"),
    )
