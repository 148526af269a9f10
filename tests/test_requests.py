"""Web-log jobs: sketches within their error bounds, batch answers per title."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cinespark.operators import recommend as R
from cinespark.operators import requests as Q
from cinespark.sources.tables import read_catalog, read_requests


def test_heavy_hitters_within_bounds(spark, small):
    requests = read_requests(spark, small)
    exact = {r["title"]: r["requests"] for r in Q.title_requests(requests).collect()}
    n = sum(exact.values())
    c10 = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    # Few counters force the sketch to discard titles, as on a large log.
    est = {r["title"]: r["requests_est"] for r in Q.approx_top_requested_titles(requests, counters=50).collect()}
    assert len(est) <= 10
    bound = n / 51
    for title, value in est.items():
        assert exact[title] - bound <= value <= exact[title]
    for title, count in exact.items():
        if count > c10 + 2 * bound:
            assert title in est


def test_heavy_hitters_exact_when_counters_suffice(spark, small):
    requests = read_requests(spark, small)
    exact = Q.top_requested_titles(requests).collect()
    est = Q.approx_top_requested_titles(requests).collect()
    assert [(r["title"], r["requests"]) for r in exact] == [(r["title"], r["requests_est"]) for r in est]


def test_distinct_clients_within_two_percent(spark, small):
    requests = read_requests(spark, small)
    exact = {
        r["day"]: r["n"]
        for r in requests.groupBy(F.to_date("requested_at").alias("day"))
        .agg(F.countDistinct("client_id").alias("n")).collect()
    }
    for r in Q.approx_distinct_clients(requests).collect():
        assert abs(r["clients_est"] - exact[r["day"]]) <= 0.02 * exact[r["day"]]


def test_batch_answers_equal_single_titles(spark, tiny):
    requests = read_requests(spark, tiny)
    catalog = read_catalog(spark, tiny)
    answers = Q.recommend_requests(requests, catalog).toPandas()
    resolved = Q.resolve_titles(requests, catalog).toPandas()
    ok = resolved[resolved.status == "ok"]
    for title in sorted(set(ok.title))[:5]:
        single = R.recommend_for_title(catalog, title).toPandas()
        for request_id in ok[ok.title == title].request_id:
            mine = answers[answers.request_id == request_id].sort_values("rank")
            assert list(mine.id) == list(single.sort_values("rank").id)


def test_resolution_statuses(spark):
    # Requests and catalogue rows made up for the test.
    catalog = spark.createDataFrame(
        [(5, "Film"), (3, "Film"), (None, "Ghost"), (7, " Padded ")], "id bigint, title string"
    )
    when = dt.datetime(2026, 6, 1)
    requests = spark.createDataFrame(
        [
            (1, when, 1, "/recommendations", "Film", None),
            (1, when, 1, "/recommendations", "Film", None),
            (2, when, 1, "/recommendations", "", None),
            (3, when, 1, "/recommendations", None, None),
            (4, when, 1, "/recommendations", "film", None),
            (5, when, 1, "/recommendations", "Ghost", None),
            (6, when, 1, "/", "Film", None),
            (7, when, 1, "/recommendations", "padded", None),
        ],
        "request_id bigint, requested_at timestamp, client_id bigint, route string, title string, page string",
    )
    got = {r["request_id"]: (r["status"], r["seed_id"]) for r in Q.resolve_titles(requests, catalog).collect()}
    assert got == {
        1: ("ok", 3),
        2: ("empty_title", None),
        3: ("empty_title", None),
        4: ("not_found", None),
        5: ("not_found", None),
        7: ("not_found", None),
    }
    loose = {r["title"]: (r["requests"], r["loose_match"]) for r in Q.unresolved_titles(requests, catalog).collect()}
    assert loose == {"film": (1, True), "Ghost": (1, False), "padded": (1, True)}


def test_lookup_answers_match_batch_answers(spark, tiny):
    requests = read_requests(spark, tiny)
    catalog = read_catalog(spark, tiny)
    from cinespark.operators.catalog import title_index

    looked_up = Q.lookup_recommendations(requests, title_index(catalog), R.recommend_all(catalog)).toPandas()
    batch = Q.recommend_requests(requests, catalog).toPandas()
    # Ids whose rows all agree give the same list either way.
    single = catalog.groupBy("id").agg(F.countDistinct(F.struct(*catalog.columns)).alias("n"))
    plain = {r["id"] for r in single.filter("n = 1").collect()}
    cols = ["request_id", "seed_id", "rank", "id", "score"]
    a = looked_up[looked_up.seed_id.isin(plain)][cols].sort_values(cols).values.tolist()
    b = batch[batch.seed_id.isin(plain)][cols].sort_values(cols).values.tolist()
    assert a == b and len(a) > 0
