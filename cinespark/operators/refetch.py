"""The order in which the poller should fetch stored movies again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinespark.operators.requests import TITLE_RESOLUTION_SQL, resolve_titles
from cinespark.operators.responses import OK_SQL, is_ok
from cinespark.plans.ranking import global_rank


def refetch_queue(catalog: DataFrame, responses: DataFrame, requests: DataFrame) -> DataFrame:
    """``position, id, requests, fetched_at`` of every movie in the catalogue.

    Movies most requested since their last good answer come first, so that what
    visitors see does not age; then those whose last good answer is oldest,
    never fetched ones before all others, then the smaller id.
    """
    movies = catalog.select("id").where("id is not null").distinct()
    fetched = responses.where(is_ok()).groupBy(F.col("movie_id").alias("id")).agg(F.max("requested_at").alias("fetched_at"))
    movies = movies.join(fetched, "id", "left")

    found = resolve_titles(requests, catalog).where("status = 'ok'").select("request_id", F.col("seed_id").alias("id"))
    asked = requests.select("request_id", "requested_at").dropDuplicates(["request_id"]).join(found, "request_id")
    since = (
        asked.join(fetched, "id", "left")
        .where("fetched_at is null or requested_at > fetched_at")
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    counted = movies.join(since, "id", "left").withColumn("requests", F.coalesce("requests", F.lit(0)))
    order = [F.col("requests").desc(), F.col("fetched_at").asc_nulls_first(), F.col("id").asc()]
    return global_rank(counted, order, "position").select("position", "id", "requests", "fetched_at")


# ---------------------------------------------------------------- the same results in SQL

REFETCH_ORDER_SQL = f"""
with fetched as (select movie_id as id, max(requested_at) as fetched_at from fetch_responses where {OK_SQL} group by 1),
found as ({TITLE_RESOLUTION_SQL}),
times as (select distinct on (request_id) request_id, requested_at from web_requests),
since as (select seed_id as id, count(*) as requests
  from found join times using (request_id) left join fetched on fetched.id = seed_id
  where status = 'ok' and (fetched_at is null or requested_at > fetched_at) group by 1),
movies as (select distinct id from movie_catalog where id is not null)
select row_number() over (order by coalesce(requests, 0) desc, fetched_at asc nulls first, id)::bigint as position,
  id, coalesce(requests, 0)::bigint as requests, fetched_at
from movies left join fetched using (id) left join since using (id)
"""
