"""Catalogue versions and stale lists against plain replays."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from datetime import datetime

import pytest

from cinespark import jobs
from cinespark import schema as S
from cinespark.functions.parse import messages_to_catalog
from cinespark.sources.tables import read_messages

OTHERS = [name for name in S.CATALOG_COLUMNS if name != "id"]
MESSAGES = "value binary, topic string, partition int, offset long, timestamp timestamp"


def replay(messages) -> list[tuple]:
    """Versions found by walking through each movie's messages in order."""
    by_id = defaultdict(list)
    for row in messages_to_catalog(messages, keep=["timestamp", "partition", "offset", "topic"]).collect():
        if row["id"] is not None:
            by_id[row["id"]].append(row)
    found = []
    for i, rows in by_id.items():
        rows.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"], r["topic"]))
        versions = []
        for row in rows:
            values = tuple(row[name] for name in OTHERS)
            if not versions or versions[-1][1] != values:
                versions.append((row["timestamp"], values))
        ends = [start for start, _ in versions[1:]] + [None]
        found += [(i, n, start, end, *values) for n, ((start, values), end) in enumerate(zip(versions, ends, strict=True), 1)]
    return sorted(found, key=repr)


def rows_of(history) -> list[tuple]:
    return sorted(map(tuple, history.collect()), key=repr)


@pytest.mark.parametrize("table", ["small", "odd"])
def test_history_of_stored_messages(spark, request, table):
    base = request.getfixturevalue(table)
    history = jobs.catalog_history(spark, base)
    assert rows_of(history) == replay(read_messages(spark, base))
    newest = {row["id"]: row for row in jobs.upsert_catalog(spark, base).where("updated_at is not null").collect()}
    last = history.where("valid_to is null").collect()
    assert len(last) == len(newest)
    assert all(row[name] == newest[row["id"]][name] for row in last for name in OTHERS)


def test_stale_lists_of_stored_tables(spark, odd):
    changed = {row["id"] for row in jobs.catalog_changes(spark, odd).where("change = 'updated'").collect()}
    kept = {row["id"] for row in jobs.upsert_catalog(spark, odd).collect()}
    lists = defaultdict(list)
    for row in jobs.recommend_all_movies(spark, odd).collect():
        lists[row["seed_id"]].append(row["id"])
    want = {(seed, len(changed & set(ids)), sum(i not in kept for i in ids)) for seed, ids in lists.items()}
    assert {tuple(row) for row in jobs.stale_recommendations(spark, odd).collect()} == {row for row in want if row[1] or row[2]}
