"""Streams equal their batch jobs over several micro-batches and a restart."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from cinespark.operators.requests import recommend_requests
from cinespark.sources.tables import read_catalog, read_messages, read_requests
from cinespark.streaming import  recommend


def split_table(source: str, folder: str, name: str, parts: int = 3) -> list[str]:
    """Cut a table into ``parts`` files kept aside, to be released one by one."""
    table = pq.read_table(source)
    step = -(-table.num_rows // parts)
    os.makedirs(f"{folder}/held", exist_ok=True)
    paths = []
    for i in range(parts):
        path = f"{folder}/held/{name}-{i}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def release(path: str, folder: str) -> None:
    os.makedirs(folder, exist_ok=True)
    shutil.copy(path, f"{folder}/{os.path.basename(path)}")


@pytest.fixture()
def message_files(small, scratch):
    held = split_table(f"{small}/movie_messages.parquet", scratch, "movie_messages")
    return held, f"{scratch}/inbox"


def test_keyed_buckets_grow_with_the_table():
    from cinespark.plans.storage import MIN_BUCKETS, ROWS_PER_BUCKET, bucket_count

    assert bucket_count(0) == MIN_BUCKETS
    assert bucket_count(MIN_BUCKETS * ROWS_PER_BUCKET) == MIN_BUCKETS
    assert bucket_count(MIN_BUCKETS * ROWS_PER_BUCKET + 1) == MIN_BUCKETS + 1
    assert bucket_count(10**11) == 10**11 // ROWS_PER_BUCKET
