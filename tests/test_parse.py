"""Parsing movie documents, flattening them, and the text helpers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinespark.functions import columns as X
from cinespark.functions.parse import (
    CORRUPT,
    is_json_object,
    messages_to_catalog,
    parse_movie,
    parse_movie_checked,
)

# Message values made up for the test, including deliberately broken JSON.
CASES = [
    ('{"id":1,"title":"a","x":1}', {"id": 1, "title": "a"}, False),
    ("{}", {"id": None, "title": None}, False),
    ('{"id":7,"genres":[]}', {"id": 7, "genres_name": []}, False),
    ('{"id":4,"genres":[{"id":1},null]}', {"id": 4, "genres_name": [None, None]}, False),
    ('{"id":3,"genres":"x","title":"c"}', {"id": 3, "title": "c", "genres_name": None}, True),
    ("not json", {"id": None, "title": None}, True),
    ('{"id":5,"title":', {"id": None, "title": None}, True),
    ('[{"id":6}]', {"id": None}, True),
    ('{"id":2,"popularity":"NaN"}', {"id": 2, "popularity": None}, True),
    ('{"id":9,"budget":3000000000,"revenue":2923706026}', {"budget": 3000000000, "revenue": 2923706026.0}, False),
]


def _messages(spark, values):
    rows = [(None if v is None else v.encode("utf-8"), "t", 0, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint")


def test_parse_and_flatten(spark):
    msgs = _messages(spark, [v for v, _, _ in CASES])
    rows = messages_to_catalog(msgs, keep=["offset"]).orderBy("offset").collect()
    corrupt = (
        msgs.select(parse_movie_checked(F.col("value").cast("string")).alias("m"), "offset")
        .orderBy("offset")
        .select(F.col("m").getField(CORRUPT).isNotNull().alias("bad"))
        .collect()
    )
    for (value, expected, bad), row, c in zip(CASES, rows, corrupt):
        for column, want in expected.items():
            assert row[column] == want, (value, column)
        assert c["bad"] == bad, value


def test_empty_and_null_values_give_all_null_rows(spark):
    rows = messages_to_catalog(_messages(spark, ["", None])).collect()
    assert len(rows) == 2
    assert all(all(v is None for v in r) for r in rows)


@pytest.mark.parametrize(
    "text,page",
    [(None, 1), ("2", 2), (" 3 ", 3), ("+4", 4), ("0", None), ("-1", None), ("2.5", None),
     ("abc", None), ("", None), ("99999999999999999999", None), ("007", 7)],
)
def test_page_numbers(spark, text, page):
    got = spark.createDataFrame([(text,)], "p string").select(X.page_number(F.col("p"))).first()[0]
    assert got == page


def test_card_text(spark):
    long_text = "x" * 99 + "\U0001F600" + "tail"
    rows = spark.createDataFrame(
        [("t", None), ("t", ""), ("t", "a" * 100), ("t", "b" * 101), (None, None), ("t", long_text)],
        "title string, overview string",
    ).select(
        X.description(F.col("title"), F.col("overview")).alias("d"),
        X.overview_head(F.col("overview")).alias("h"),
        X.overview_rest(F.col("overview")).alias("r"),
    ).collect()
    assert [r["d"] for r in rows[:2]] == ["t", "t - "]
    assert rows[4]["d"] == ""
    assert (rows[0]["h"], rows[0]["r"]) == ("N/A", None)
    assert (rows[1]["h"], rows[1]["r"]) == ("N/A", None)
    assert (rows[2]["h"], rows[2]["r"]) == ("a" * 100, None)
    assert (rows[3]["h"], rows[3]["r"]) == ("b" * 100 + "...", "b")
    # The cut counts code points, so the emoji stays whole.
    assert (rows[5]["h"], rows[5]["r"]) == ("x" * 99 + "\U0001F600...", "tail")


def test_genre_labels(spark):
    rows = spark.createDataFrame(
        [(["A", None, "B"],), ([],), (None,)], "g array<string>"
    ).select(X.genre_label(F.col("g"))).collect()
    assert [r[0] for r in rows] == ["A, None, B", "", ""]


def test_encode_then_parse_round_trips(spark):
    from cinespark import schema as S
    from cinespark.functions.parse import encode_movie, parse_movie

    # Movie records made up for the test, with wide numbers and nested nulls.
    movies = spark.createDataFrame(
        [
            {"id": 1, "title": "A", "budget": 3000000000, "revenue": 2923706026.0,
             "genres": [{"id": 1, "name": "X"}, None], "popularity": 0.1,
             "belongs_to_collection": {"id": 2, "name": "C", "poster_path": None, "backdrop_path": None}},
            {"id": 2, "title": None, "genres": [], "production_companies": None},
        ],
        S.MOVIE,
    )
    messages = encode_movie(movies)
    assert [bytes(r["key"]) for r in messages.orderBy("key").collect()] == [b"1", b"2"]
    back = messages.select(parse_movie(F.col("value").cast("string")).alias("m")).select("m.*")
    assert sorted(back.collect(), key=lambda r: r["id"]) == sorted(movies.collect(), key=lambda r: r["id"])


def test_only_whole_json_objects_are_parsed(spark):
    # Made-up bodies: the first two are JSON objects, the others are not.
    bodies = [
        '{"id":1,"title":"a"}',
        ' {"id":2,"genres":"x"}\n',
        '{"id":3} xyz',
        '{"id":4}{"id":5}',
        "{'id':6}",
        '{"id":7,"title":"a\tb"}',
        '{"id":8},"v":{"id":9}',
        '{"id":10}}',
        '[{"id":11}]',
        "12",
        "",
        None,
    ]
    rows = spark.createDataFrame(list(enumerate(bodies)), "n int, body string")
    found = rows.select("n", is_json_object(F.col("body")), parse_movie(F.col("body")).getField("id")).collect()
    assert {tuple(row) for row in found} == {(0, True, 1), (1, True, 2), *((n, False, None) for n in range(2, 12))}
