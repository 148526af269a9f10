"""Jobs over clients' histories against a plain replay of the log."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from cinespark import jobs
from cinespark.operators import visitors
from cinespark.operators.requests import recommend_requests
from cinespark.sources.tables import read_catalog, read_requests
from helpers import catalog_rows


def most_shared(pairs: set[tuple], k: int = 10) -> set[tuple]:
    """Counts every pair of movies of every client."""
    movies, clients = defaultdict(set), defaultdict(Counter)
    for client, seed in pairs:
        movies[client].add(seed)
    for own in movies.values():
        for seed in own:
            clients[seed].update(own - {seed})
    ranked = {seed: sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:k] for seed, counts in clients.items()}
    return {(seed, rank, i, n) for seed, best in ranked.items() for rank, (i, n) in enumerate(best, 1)}


@pytest.fixture(scope="module")
def visited(spark):
    """A made-up log in which one client made a third of all requests, and three more ask for much."""
    chance = random.Random(6)
    titles = [f"Film {i}" for i in range(160)]
    catalog = catalog_rows(
        spark,
        [{"id": i, "title": title, "genres_name": [chance.choice("AB")], "popularity": 10.0 + i % 7, "vote_average": 6.0 + i % 3} for i, title in enumerate(titles)],
    )
    clients = [1] * 900 + [2] * 300 + [3] * 200 + [4] * 150 + [None] * 50 + [chance.randint(5, 150) for _ in range(1100)]
    start = datetime(2026, 6, 1)
    log = [
        (i, start + timedelta(seconds=chance.randint(0, 2000)), client, "/recommendations", chance.choice([*titles, "Unknown", None]))
        for i, client in enumerate(clients)
    ]
    schema = "request_id long, requested_at timestamp, client_id long, route string, title string"
    return spark.createDataFrame(log + log[:40], schema), catalog, log


@pytest.mark.parametrize("heavy", [(8, 100), (2, 20), (0, 0)])
def test_also_requested_equals_counting_all_pairs(visited, heavy):
    requests, catalog, log = visited
    pairs = {(client, int(title.split()[1])) for _, _, client, _, title in log if client and title and title != "Unknown"}
    found = visitors.also_requested(requests, catalog, heavy_clients=heavy[0], heavy_movies=heavy[1])
    assert {tuple(row) for row in found.collect()} == most_shared(pairs)


def test_pairs_of_movies_are_counted_in_blocks(visited, monkeypatch):
    """Pairs are not shuffled, and small blocks and few pairs at once change no count."""
    monkeypatch.setattr(visitors, "BLOCK", 150)
    monkeypatch.setattr(visitors, "PAIRS_AT_ONCE", 40)
    requests, catalog, log = visited
    pairs = {(client, int(title.split()[1])) for _, _, client, _, title in log if client and title and title != "Unknown"}
    found = visitors.also_requested(requests, catalog)
    assert {tuple(row) for row in found.collect()} == most_shared(pairs)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInPandas" in plan and "Join [client_id" not in plan


def replay(followed: list, listed: dict[int, set]) -> dict[int, tuple[int, int]]:
    """Trials and hits by movie, walking through each client's requests in order."""
    histories, totals = defaultdict(list), defaultdict(lambda: [0, 0])
    for request in followed:
        histories[request["client_id"]].append(request)
    for history in histories.values():
        history.sort(key=lambda r: (r["requested_at"], r["request_id"]))
        for one, after in zip(history, history[1:], strict=False):
            if one["seed_id"] != after["seed_id"]:
                totals[one["seed_id"]][0] += 1
                totals[one["seed_id"]][1] += after["seed_id"] in listed.get(one["request_id"], ())
    return {seed: tuple(total) for seed, total in totals.items()}


def test_hits_equal_a_replay_of_the_log(visited):
    requests, catalog, _ = visited
    listed = defaultdict(set)
    for row in recommend_requests(requests, catalog).collect():
        listed[row["request_id"]].add(row["id"])
    want = replay(visitors.followed_requests(requests, catalog).collect(), listed)
    rows = visitors.recommendation_hits(requests, catalog).collect()
    assert {row["seed_id"]: (row["trials"], row["hits"]) for row in rows} == want
    assert sum(row["hits"] for row in rows) > 0 and all(row["hit_rate"] == row["hits"] / row["trials"] for row in rows)


def test_lists_are_not_broadcast_to_the_steps(spark, visited):
    requests, catalog, _ = visited
    plan = visitors.recommendation_hits(requests, catalog)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [title" in plan and "BroadcastHashJoin [title" not in plan


def test_a_visit_ends_after_a_long_pause(spark, visited):
    """A made-up history with pauses of exactly, and just over, half an hour."""
    _, catalog, _ = visited
    start = datetime(2026, 6, 1, 23, 50)
    log = [(0, "/", None), (1800, "/recommendations", "Film 3"), (3601, "/recommendations", "Unknown"), (3601, "/favicon.ico", None)]
    rows = [(i, start + timedelta(seconds=after), 7, route, title, None) for i, (after, route, title) in enumerate(log)]
    schema = "request_id long, requested_at timestamp, client_id long, route string, title string, page string"
    requests = spark.createDataFrame([*rows[::-1], *rows[:2], (9, start, None, "/", None, None)], schema)
    found = visitors.visits(requests, catalog).orderBy("started_at").collect()
    assert [tuple(row)[3:] for row in found] == [(2, 1, 1, 0, 1800.0), (2, 0, 0, 1, None)]
    assert visitors.visits(requests.limit(0), catalog).count() == 0


def test_jobs_on_odd_tables(spark, odd):
    requests, catalog = read_requests(spark, odd), read_catalog(spark, odd)
    followed = visitors.followed_requests(requests, catalog).collect()
    pairs = {(row["client_id"], row["seed_id"]) for row in followed}
    assert {tuple(row) for row in jobs.also_requested(spark, odd).collect()} == most_shared(pairs)
