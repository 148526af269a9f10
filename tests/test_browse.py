"""Browsing: golden pages, deep pages, the distributed ranking, served requests."""

from __future__ import annotations

import datetime as dt

from cinespark.operators import browse as B
from cinespark.plans.ranking import global_rank

from helpers import catalog_rows, golden_catalog

PAGE_1 = [15, 7, 9, 6, 4, 11, 12, 1, 2, 8]
PAGE_2 = [10, 3, 5, 14, 13]


def _ids(df):
    return [r["id"] for r in df.orderBy("rank").collect()]


def test_golden_pages(spark):
    cat = golden_catalog(spark)
    assert _ids(B.browse_page(cat, 1)) == PAGE_1
    assert _ids(B.browse_page(cat, 2)) == PAGE_2
    assert _ids(B.browse_page(cat, 3)) == []
    assert B.page_count(cat, 1).first().asDict() == {"total_movies": 15, "total_pages": 2}
    assert B.page_count(cat, 3).first().asDict() == {"total_movies": 15, "total_pages": 1}
    assert B.browse_page(cat, 0).count() == 0
    assert B.browse_page(cat, 2**62).count() == 0
    assert B.page_count(cat, 1, 0).count() == 0


def test_deep_pages_use_the_ranking(spark, monkeypatch):
    cat = golden_catalog(spark)
    monkeypatch.setattr(B, "TOP_K_DEPTH", 0)
    assert _ids(B.browse_page(cat, 1)) == PAGE_1
    assert [r["rank"] for r in B.browse_page(cat, 2).orderBy("rank").collect()] == list(range(11, 16))


def test_ranking_spreads_a_large_tie(spark):
    # Ten thousand identical rows made up for the test: one hot sort key.
    rows = [dict(id=1, title="same", popularity=1.0)] * 10_000 + [dict(id=2, title="top", popularity=9.0)]
    ranked = B.browse_ranking(catalog_rows(spark, rows)).toPandas().sort_values("rank")
    assert list(ranked["rank"]) == list(range(1, 10_002))
    assert ranked.iloc[0]["id"] == 2
    assert list(ranked["page"]) == [(r + 9) // 10 for r in range(1, 10_002)]


def test_global_rank_is_dense(spark):
    df = spark.range(0, 5000).selectExpr("id % 37 as k", "id")
    from pyspark.sql import functions as F

    ranked = global_rank(df, [F.col("k").asc(), F.col("id").desc()], partitions=7).toPandas()
    ranked = ranked.sort_values("rank")
    assert list(ranked["rank"]) == list(range(1, 5001))
    assert list(zip(ranked.k, -ranked.id)) == sorted(zip(ranked.k, -ranked.id))


def test_served_requests(spark):
    cat = golden_catalog(spark)
    when = dt.datetime(2026, 6, 1)
    # Log lines made up for the test.
    requests = spark.createDataFrame(
        [
            (1, when, 1, "/", None, None),
            (2, when, 1, "/", None, "2"),
            (3, when, 1, "/", None, "3"),
            (4, when, 1, "/", None, "abc"),
            (4, when, 1, "/", None, "abc"),
            (6, when, 1, "/", None, "9223372036854775807"),
            (5, when, 1, "/recommendations", "Anchor", None),
        ],
        "request_id bigint, requested_at timestamp, client_id bigint, route string, title string, page string",
    )
    got = {r["request_id"]: r.asDict() for r in B.serve_browse_requests(requests, cat).collect()}
    assert set(got) == {1, 2, 3, 4, 6}
    assert (got[6]["status"], got[6]["total_pages"], got[6]["ids"]) == ("ok", 1, [])
    assert (got[1]["status"], got[1]["page"], got[1]["total_pages"], got[1]["ids"]) == ("ok", 1, 2, PAGE_1)
    assert got[2]["ids"] == PAGE_2
    assert (got[3]["ids"], got[3]["total_pages"]) == ([], 1)
    assert (got[4]["status"], got[4]["page"], got[4]["ids"]) == ("bad_page", None, None)
