"""Answering recommendation requests as they arrive.

Repeated log lines are dropped by a stateful deduplication on request id
before any work is done. Each micro-batch then reads the catalogue afresh
(so newly stored movies are seen), answers its requests with the batch job,
and writes the answers under its own batch id, replacing what a replay of
the same batch wrote before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinespark.operators.recommend import Rules
from cinespark.operators.requests import RECOMMEND_ROUTE, recommend_requests
from cinespark.streaming.runner import start


def answer_batches(
    read_catalog: Callable[[], DataFrame], out: str, rules: Rules = Rules()
) -> Callable[[DataFrame, int], None]:
    def answer(batch: DataFrame, batch_id: int) -> None:
        answers = recommend_requests(batch, read_catalog(), rules)
        answers.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return answer


def recommend_stream(
    spark: SparkSession,
    requests: DataFrame,
    read_catalog: Callable[[], DataFrame],
    out: str,
    checkpoint: str,
    once: bool = False,
    rules: Rules = Rules(),
) -> StreamingQuery:
    """Answer each new recommendation request against the current catalogue.
    ``read_catalog`` is called once per micro-batch."""
    fresh = requests.filter(F.col("route") == RECOMMEND_ROUTE).dropDuplicates(["request_id"])
    return start(fresh, checkpoint, sink=answer_batches(read_catalog, out, rules), once=once)


def read_answers(spark: SparkSession, out: str) -> DataFrame:
    """All answers written so far."""
    return spark.read.parquet(out).select("request_id", "seed_id", "rank", "id", "title", "score")
