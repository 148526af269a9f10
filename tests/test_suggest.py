"""Suggested titles against the edit distance of every pair."""

from __future__ import annotations

import random

import pytest

from cinespark import jobs
from cinespark.operators.catalog import title_index
from cinespark.operators.requests import loose_key, unresolved_titles
from cinespark.operators.suggest import suggest_titles
from cinespark.sources.tables import read_catalog, read_requests
from helpers import catalog_rows


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def closest(asked: list[tuple[str, str]], known: list[tuple[str, int, str]]) -> set[tuple]:
    """Compares every asked title with every known one of nearly its length."""
    found = set()
    for title, loose in asked:
        near = [(edits(loose, other), seed, name) for name, seed, other in known if abs(len(other) - len(loose)) <= 2]
        near = [row for row in near if row[0] == 0 or (row[0] <= 2 and 2 * row[0] < len(loose))]
        if near:
            distance, seed, name = min(near)
            found.add((title, name, seed, distance))
    return found


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_suggestions_equal_comparing_all_pairs(spark, request, folder):
    base = request.getfixturevalue(folder)
    requests, catalog = read_requests(spark, base), read_catalog(spark, base)
    asked = unresolved_titles(requests, catalog).select("title", loose_key("title")).collect()
    known = title_index(catalog).select("title", "seed_id", loose_key("title")).collect()
    assert {tuple(row) for row in jobs.suggest_titles(spark, base).collect()} == closest(asked, known)


def test_typing_errors_of_every_kind_are_found(spark):
    chance = random.Random(8)
    titles = ["".join(chance.choices("abé日", k=chance.randint(1, 14))) for _ in range(150)]
    asked = []
    for title in titles * 3:
        text = list(title)
        for _ in range(chance.randint(0, 3)):
            place = chance.randint(0, len(text))
            text[place : place + chance.randint(0, 1)] = chance.choices("abé日", k=chance.randint(0, 1))
        asked.append("".join(text))
    catalog = catalog_rows(spark, [{"id": i % 90, "title": title} for i, title in enumerate(titles)])
    log = [(i, "/recommendations", title) for i, title in enumerate(asked)]
    requests = spark.createDataFrame(log, "request_id long, route string, title string")
    lowest = {title: min(i % 90 for i, t in enumerate(titles) if t == title) for title in titles}
    want = closest([(t, t) for t in set(asked) - set(titles) - {""}], [(t, seed, t) for t, seed in lowest.items()])
    assert {tuple(row) for row in suggest_titles(requests, catalog).collect()} == want and len(want) > 100
