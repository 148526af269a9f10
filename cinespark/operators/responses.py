"""Jobs over the poller's API responses.

The poller asks the movie API for ids in rising order and records one row
per call: the id asked for, when, the HTTP status (null when the client
failed before an answer), the body and the client's error text. An attempt
is *ok* when its status is 200 and its body is a JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinespark.functions.columns import utc_day
from cinespark.functions.parse import is_json_object, messages_to_catalog


def is_ok(status: Column | None = None, body: Column | None = None) -> Column:
    status = F.col("status") if status is None else status
    body = F.col("body") if body is None else body
    return F.coalesce((status == 200) & is_json_object(body), F.lit(False))


def failure_reason() -> Column:
    """Null for an ok attempt; else ``exception`` (no status), ``bad_body``
    (200 without a JSON object) or ``http_<status>``."""
    status = F.col("status")
    return (
        F.when(is_ok(), F.lit(None).cast("string"))
        .when(status.isNull(), F.lit("exception"))
        .when(status == 200, F.lit("bad_body"))
        .otherwise(F.concat(F.lit("http_"), status.cast("string")))
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """``attempt_id, movie_id, outcome, reason`` for every attempt."""
    reason = failure_reason()
    return responses.select(
        "attempt_id",
        "movie_id",
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("outcome"),
        reason.alias("reason"),
    )


def split_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ok, failed) attempts from one classification.

    Both outputs filter the same stored responses; nothing is fetched again.
    Store responses before splitting them (as the fetch job does) so that
    the two outputs cannot see different calls."""
    classified = classify_responses(responses)
    return (
        classified.filter(F.col("outcome") == "ok"),
        classified.filter(F.col("outcome") == "failed"),
    )


def movie_messages_from(responses: DataFrame) -> DataFrame:
    """``attempt_id, key, value``: one message per ok attempt, keyed by the
    movie id in decimal, the body's UTF-8 bytes unchanged as value. A movie
    fetched twice is published twice."""
    return responses.filter(is_ok()).select(
        "attempt_id",
        F.col("movie_id").cast("string").cast("binary").alias("key"),
        F.col("body").cast("binary").alias("value"),
    )


def retry_backlog(responses: DataFrame) -> DataFrame:
    """``movie_id, attempts, last_status, last_attempt_at`` for ids that
    never got a definite answer: no ok attempt and no 404."""
    last = F.max_by(
        F.struct("status", "requested_at"), F.struct("requested_at", "attempt_id")
    )
    return (
        responses.groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("attempts"),
            F.max(is_ok().cast("int")).alias("_ok"),
            F.max((F.col("status") == 404).cast("int")).alias("_gone"),
            last.alias("_last"),
        )
        .filter((F.col("_ok") == 0) & (F.coalesce(F.col("_gone"), F.lit(0)) == 0))
        .select(
            "movie_id",
            "attempts",
            F.col("_last.status").alias("last_status"),
            F.col("_last.requested_at").alias("last_attempt_at"),
        )
    )


def poller_resume_point(responses: DataFrame) -> DataFrame:
    """``next_id, last_attempt_at``: one more than the greatest id asked for,
    and when the last call was made."""
    return responses.agg(
        (F.max("movie_id") + 1).cast("long").alias("next_id"),
        F.max("requested_at").alias("last_attempt_at"),
    )


def _message_ids(messages: DataFrame) -> DataFrame:
    parsed = messages_to_catalog(messages, keep=["timestamp"])
    return parsed.filter(F.col("id").isNotNull()).select("id", "timestamp")


def _first_ok(responses: DataFrame) -> DataFrame:
    return (
        responses.filter(is_ok())
        .groupBy("movie_id")
        .agg(F.min("requested_at").alias("fetched_at"))
    )


def unpublished_movies(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """``movie_id, first_ok_at``: movies fetched successfully whose id no
    parseable message carries."""
    published = _message_ids(messages).select(F.col("id").alias("movie_id"))
    return (
        _first_ok(responses)
        .join(published, "movie_id", "left_anti")
        .select("movie_id", F.col("fetched_at").alias("first_ok_at"))
    )


def publish_lag(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """``movie_id, fetched_at, first_message_at, lag_seconds``: time from a
    movie's first ok fetch to its first message on the topic."""
    first_message = (
        _message_ids(messages)
        .groupBy(F.col("id").alias("movie_id"))
        .agg(F.min("timestamp").alias("first_message_at"))
    )
    return (
        _first_ok(responses)
        .join(first_message, "movie_id")
        .select(
            "movie_id",
            "fetched_at",
            "first_message_at",
            (
                (F.unix_micros("first_message_at") - F.unix_micros("fetched_at")) / F.lit(1e6)
            ).alias("lag_seconds"),
        )
    )


def outcome_class() -> Column:
    status = F.col("status")
    return (
        F.when(is_ok(), F.lit("ok"))
        .when(status == 200, F.lit("bad_body"))
        .when(status == 404, F.lit("not_found"))
        .when(status == 429, F.lit("rate_limited"))
        .when(status.between(500, 599), F.lit("server_error"))
        .when(status.isNull(), F.lit("exception"))
        .otherwise(F.lit("other"))
    )


def fetch_outcomes_daily(responses: DataFrame) -> DataFrame:
    """``day, outcome, attempts, movies`` per UTC day and outcome class."""
    return (
        responses.select(
            utc_day(F.col("requested_at")).alias("day"),
            outcome_class().alias("outcome"),
            "movie_id",
        )
        .groupBy("day", "outcome")
        .agg(
            F.count(F.lit(1)).cast("long").alias("attempts"),
            F.countDistinct("movie_id").cast("long").alias("movies"),
        )
    )


# ---------------------------------------------------------------- the same results in SQL

OK_SQL = "(status = 200 and coalesce(json_type(try_cast(body as json)) = 'OBJECT', false))"

RETRY_BACKLOG_SQL = f"""
select movie_id, count(*)::bigint as attempts,
  arg_max(status, (requested_at, attempt_id)) as last_status,
  max(requested_at) as last_attempt_at
from fetch_responses group by movie_id
having not bool_or(coalesce({OK_SQL}, false)) and not bool_or(coalesce(status = 404, false))
"""

RESUME_POINT_SQL = """
select (max(movie_id) + 1)::bigint as next_id, max(requested_at) as last_attempt_at
from fetch_responses
"""

DAILY_OUTCOMES_SQL = f"""
select cast(timezone('UTC', requested_at) as date) as day, case
  when {OK_SQL} then 'ok' when status = 200 then 'bad_body' when status = 404 then 'not_found'
  when status = 429 then 'rate_limited' when status between 500 and 599 then 'server_error'
  when status is null then 'exception' else 'other' end as outcome,
  count(*)::bigint as attempts, count(distinct movie_id)::bigint as movies
from fetch_responses group by 1, 2
"""

ATTEMPT_OUTCOMES_SQL = f"""
select attempt_id, movie_id,
  case when {OK_SQL} then 'ok' else 'failed' end as outcome,
  case when {OK_SQL} then null when status is null then 'exception'
    when status = 200 then 'bad_body' else 'http_' || status::varchar end as reason
from fetch_responses
"""
