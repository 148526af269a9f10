"""Mined negatives against all pairs in plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinespark.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank string"


def plain(rows: list[tuple], chosen) -> set[tuple]:
    rows = [r for r in rows if r[0] is not None and r[2] is not None and r[1] is not None]
    rows = [r for r in rows if all(x is not None and math.isfinite(x) for x in r[1])]
    found = set()
    whole = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in dict((r[0], r) for r in rows).values()]
    for anchor, vector, label in filter(lambda r: chosen(r[0]), whole):
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i, own) for i, v, own in whole if i != anchor)
        for top, positive, _ in [s for s in scored if s[2] == label][:5]:
            window = [(s, i) for s, i, own in scored if own != label and -80 * top <= -100 * s <= -100 * top]
            found |= {(anchor, positive, n, i, -top, -s) for n, (s, i) in enumerate(window[:5], 1)}
    return found


def test_negatives_equal_a_search_of_all_pairs(spark):
    chance = random.Random(5)
    # Few distinct directions, so that scores tie; one label holds most rows.
    base = [[chance.uniform(-1, 1) for _ in range(7)] for _ in range(12)]
    rows = [(i, [x + chance.choice((0, 0, 0.1)) for x in chance.choice(base)], chance.choice((0, 0, 0, 1, 2))) for i in range(300)]
    odd = [(300, None, 1), (301, [0.1, None], 1), (302, [float("nan")] * 7, 0), (303, [float("inf")] * 7, 0), (304, [], 1), (305, [0.5, 0.25], 2), (306, base[0], None), (None, base[0], 0), (20, rows[20][1], rows[20][2])]
    table = spark.createDataFrame([(*r, "s", "r") for r in rows + odd], SCHEMA)
    got = [tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect()]
    want = plain(rows + odd, lambda i: i % 10 == 0)
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 100
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_huge_components_are_counted_exactly(spark):
    rows = [(0, [3e9, 1.0], 0), (1, [3e9, 2.0], 0), (2, [3e9, 1.5], 1), (3, [2e9, 1.0], 1)]
    table = spark.createDataFrame([(*r, "s", "r") for r in rows], SCHEMA)
    got = hard_negatives.mine(table, F.col("vec_id") == 0).collect()
    assert [(r["positive_id"], r["rank"], r["negative_id"]) for r in got] == [(1, 1, 2)]


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 65, 40), (64, 64, 130), (101, 77, 99), (0, 5, 3)])
def test_recursive_products_are_exact(shape):
    rows, inner, columns = shape
    chance = np.random.default_rng(1)
    for most in (300, 2**28):
        a, b = chance.integers(-most, most, (rows, inner)), chance.integers(-most, most, (inner, columns))
        assert np.array_equal(hard_negatives.strassen(a, b), a.astype(object) @ b.astype(object))
