"""Refreshing stored recommendation lists."""

from __future__ import annotations

import tempfile

import pytest

from cinespark.operators.refresh import list_changes, read_lists, refresh_lists, write_lists
from cinespark.plans.storage import MIN_BUCKETS, table_buckets

SCHEMA = "seed_id bigint, rank bigint, id bigint, title string, score bigint"

# Made-up lists: seed 1 changes, seed 2 is dropped, seed 3 stays and
# seed 4 is new.
OLD = [(1, 1, 10, "a", 2), (1, 2, 11, "b", 2), (2, 1, 20, "c", 3), (3, 1, 30, "d", 2)]
NEW = [(1, 1, 10, "a", 2), (1, 2, 12, "e", 2), (3, 1, 30, "d", 2), (4, 1, 40, None, 3)]


def test_refresh_rewrites_changed_lists_only(spark):
    folder = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    path, changes_path = f"{folder}/lists", f"{folder}/changes"
    write_lists(spark.createDataFrame(OLD, SCHEMA), path)
    assert table_buckets(spark, path) == MIN_BUCKETS
    changes = refresh_lists(spark, spark.createDataFrame(NEW, SCHEMA), path, changes_path)
    assert {tuple(r) for r in changes.collect()} == {(1, "changed"), (2, "removed"), (4, "added")}
    stored = read_lists(spark, path)
    assert sorted(stored.collect(), key=lambda r: (r[0], r[1])) == sorted(
        [tuple(r) for r in NEW], key=lambda r: (r[0], r[1])
    )
    # The layout survives a rewrite, so a second refresh finds it.
    assert table_buckets(spark, path) == MIN_BUCKETS
    again = refresh_lists(spark, spark.createDataFrame(NEW, SCHEMA), path, changes_path)
    assert again.count() == 0


def test_any_difference_changes_a_list(spark):
    old = [(1, 1, 10, "a", 2), (2, 1, 10, None, 2), (3, 1, None, "a", 2), (4, 1, 10, "a", 2), (4, 2, 11, "b", 2)]
    new = [(1, 1, 10, None, 2), (2, 1, 10, None, 2), (3, 1, 2, "a", None), (4, 1, 11, "b", 2), (4, 2, 10, "a", 2)]
    compared = list_changes(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA))
    assert {tuple(r) for r in compared.collect()} == {(1, "changed"), (3, "changed"), (4, "changed")}
    # Comparing takes one digest a list from each task, not its rows.
    assert "collect_list" not in compared._jdf.queryExecution().optimizedPlan().toString()
