"""Streaming jobs read a table that is a folder of part files, as they read a single file."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from cinespark import jobs

from helpers import canon


@pytest.fixture(scope="module")
def in_parts(tiny, tmp_path_factory):
    """The smallest tables, each a folder of two part files."""
    base = tmp_path_factory.mktemp("parts")
    for name in ("movie_catalog", "movie_messages", "fetch_responses", "web_requests"):
        table = pq.read_table(f"{tiny}/{name}.parquet")
        half = table.num_rows // 2
        os.makedirs(base / f"{name}.parquet")
        for i, part in enumerate((table.slice(0, half), table.slice(half))):
            pq.write_table(part, base / f"{name}.parquet" / f"part-{i:04}.parquet")
    return str(base)


@pytest.mark.parametrize("name", ["dedupe_message_stream", "live_dashboard", "messages_per_hour_stream", "poll_to_topic_stream", "recommend_stream", "request_counts_stream"])
def test_folder_of_parts_streams_like_one_file(spark, tiny, in_parts, name):
    expected, got = (getattr(jobs, name)(spark, base).toPandas() for base in (tiny, in_parts))
    assert len(got) > 0
    assert canon(got) == canon(expected)
