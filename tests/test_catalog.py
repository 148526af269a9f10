"""Catalogue upkeep: compaction, merging, change feed, quality checks."""

from __future__ import annotations

import datetime as dt

from cinespark.operators import catalog as K
from cinespark.sources.tables import read_catalog, read_messages

from helpers import catalog_rows


def test_dedupe_keeps_most_voted_row(spark):
    cat = catalog_rows(
        spark,
        [
            dict(id=1, title="a", vote_count=5),
            dict(id=1, title="b", vote_count=9),
            dict(id=1, title="c", vote_count=None),
            dict(id=None, title="no id"),
            dict(),
        ],
    )
    rows = K.dedupe_catalog(cat).collect()
    assert [(r["id"], r["title"]) for r in rows] == [(1, "b")]


def test_upsert_is_idempotent(spark, small):
    catalog, messages = read_catalog(spark, small), read_messages(spark, small)
    merged = K.upsert_catalog(catalog, messages)
    ids = merged.select("id")
    assert ids.count() == ids.distinct().count()
    again = K.merge_newest(merged, K.newest_messages(messages))
    key = ["id", "title", "popularity", "vote_count", "updated_at"]
    assert sorted(map(tuple, merged.select(key).collect()), key=repr) == sorted(
        map(tuple, again.select(key).collect()), key=repr
    )


def test_messages_are_parsed_once(spark, small):
    newest = K.newest_messages(read_messages(spark, small))
    plan = newest._jdf.queryExecution().optimizedPlan().toString()
    parsing = [line for line in plan.splitlines() if "from_json(" in line]
    assert len(parsing) == 1


def test_change_feed(spark):
    stored = catalog_rows(
        spark, [dict(id=1, title="same", popularity=1.0), dict(id=2, title="old", popularity=2.0)]
    )
    when = dt.datetime(2026, 6, 1)
    # Messages made up for the test.
    docs = [
        '{"id":1,"title":"same","popularity":1.0}',
        '{"id":2,"title":"new title","popularity":2.0}',
        '{"id":3,"title":"fresh"}',
        "broken",
    ]
    messages = spark.createDataFrame(
        [(d.encode(), "t", 0, i, when) for i, d in enumerate(docs)],
        "value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    got = {r["id"]: r["change"] for r in K.catalog_changes(stored, messages).collect()}
    assert got == {1: "unchanged", 2: "updated", 3: "new"}


def test_quality_report(spark):
    cat = catalog_rows(
        spark,
        [
            dict(id=1, title=" padded", genres_name=["A", None], release_date="2020-02-30"),
            dict(id=1, title=" padded", genres_name=["A", None], release_date="2020-02-30"),
            dict(id=2, title="ok", genres_name=[], release_date="2020-02-29", popularity=1.0, vote_average=5.0),
            dict(),
        ],
    )
    got = {r["check"]: r["rows"] for r in K.catalog_quality_report(cat).collect()}
    assert got == {
        "all_null": 1, "null_id": 1, "null_title": 1, "padded_title": 2, "null_genres": 1,
        "empty_genres": 1, "null_genre_name": 2, "bad_release_date": 2, "null_popularity": 3,
        "null_rating": 3, "repeated_id": 2, "repeated_row": 1,
    }
