"""Jobs over the web application's request log.

A recommendation request names a title; it resolves to the catalogue row
with exactly that title and the lowest id. Titles compare exactly: case,
white space and Unicode form all matter. Log lines repeated in full are one
request, so every job counts each ``request_id`` once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinespark.functions.columns import utc_day
from cinespark.operators.catalog import title_index
from cinespark.operators.recommend import Rules, recommend_in_rounds, title_seed_rows

RECOMMEND_ROUTE = "/recommendations"

# Counters each task keeps for the heavy-hitter sketch; each estimate is
# below the true count by at most (requests / (HEAVY_HITTER_COUNTERS + 1)).
HEAVY_HITTER_COUNTERS = 2000

_PADDING = r"(?U)^\s+|\s+$"


def recommendation_requests(requests: DataFrame) -> DataFrame:
    """Requests to the recommendation route, each request id once."""
    return requests.filter(F.col("route") == RECOMMEND_ROUTE).dropDuplicates(["request_id"])


def titled_requests(requests: DataFrame) -> DataFrame:
    """Recommendation requests naming a title (neither null nor '')."""
    return recommendation_requests(requests).filter(
        F.col("title").isNotNull() & (F.col("title") != "")
    )


def resolve_titles(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """``request_id, title, status, seed_id``: ``empty_title`` for a null or
    '' title, ``not_found`` when no row with an id has exactly that title,
    else ``ok`` with the lowest such id. Requests without title skip the
    join to the title index."""
    index = title_index(catalog).select("title", "seed_id")
    asked = recommendation_requests(requests).select("request_id", "title")
    empty = F.col("title").isNull() | (F.col("title") == "")
    named = asked.filter(~empty).join(index, "title", "left").select(
        "request_id",
        "title",
        F.when(F.col("seed_id").isNull(), F.lit("not_found")).otherwise(F.lit("ok")).alias("status"),
        "seed_id",
    )
    unnamed = asked.filter(empty).select(
        "request_id", "title", F.lit("empty_title").alias("status"), F.lit(None).cast("long").alias("seed_id")
    )
    return named.unionByName(unnamed)


def recommend_requests(
    requests: DataFrame, catalog: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """``request_id, seed_id, rank, id, title, score`` for every resolved
    recommendation request.

    Each distinct requested title is answered once and the lists are joined
    back to the requests, so a title asked for by a tenth of all requests
    costs one recommendation. The lists are shuffled to the requests: stored,
    they may look small enough to broadcast, but take many times that memory."""
    resolved = resolve_titles(requests, catalog).filter(F.col("status") == "ok")
    asked_titles = resolved.select("title").distinct()
    seeds = title_seed_rows(catalog).join(asked_titles, "title", "left_semi")
    lists = recommend_in_rounds(catalog, seeds, rules, key="title").withColumnRenamed(
        "seed_key", "_asked"
    )
    return resolved.select("request_id", F.col("title").alias("_asked")).join(
        lists.hint("merge"), "_asked"
    ).select("request_id", "seed_id", "rank", "id", "title", "score")


def title_requests(requests: DataFrame) -> DataFrame:
    """``title, requests`` over titled recommendation requests."""
    return (
        titled_requests(requests)
        .groupBy("title")
        .agg(F.count(F.lit(1)).cast("long").alias("requests"))
    )


def top_requested_titles(requests: DataFrame, n: int = 10) -> DataFrame:
    """``rank, title, requests``: the ``n`` most requested titles, ties by
    title in code-point order."""
    order = [F.col("requests").desc(), F.col("title").asc()]
    top = title_requests(requests).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
        "title",
        "requests",
    )


def loose_key(title):
    """A title with white space trimmed at both ends and lower-cased."""
    return F.lower(F.regexp_replace(title, _PADDING, ""))


def unresolved_titles(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """``title, requests, loose_match`` for requested titles no row with an
    id carries exactly; ``loose_match`` tells whether one matches after
    trimming white space and lower-casing both."""
    known = catalog.filter(F.col("id").isNotNull() & F.col("title").isNotNull())
    exact = known.select("title").distinct()
    loose = known.select(loose_key(F.col("title")).alias("_loose")).distinct().withColumn(
        "loose_match", F.lit(True)
    )
    return (
        title_requests(requests)
        .join(exact, "title", "left_anti")
        .withColumn("_loose", loose_key(F.col("title")))
        .join(loose, "_loose", "left")
        .select(
            "title", "requests", F.coalesce(F.col("loose_match"), F.lit(False)).alias("loose_match")
        )
    )


def _misra_gries(counters: int):
    """Per-task heavy-hitter summary: at most ``counters`` titles with
    counts that undercount by at most (rows seen) / (counters + 1)."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["title"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                # Merging keeps the bound: subtract the (counters+1)-th largest.
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"title": summary.index.astype(object), "n": summary.values})

    return summarise


def approx_top_requested_titles(
    requests: DataFrame, n: int = 10, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """``title, requests_est``: heavy-hitter estimates of the ``n`` most
    requested titles.

    Each task summarises its requests in a Misra-Gries sketch of at most
    ``counters`` titles; summing the sketches per title keeps every estimate
    within (requests / (counters + 1)) below the true count. Memory per task
    is bounded by ``counters`` whatever the number of distinct titles."""
    titled = titled_requests(requests).select("title")
    sketches = titled.mapInPandas(_misra_gries(counters), "title string, n long")
    estimates = sketches.groupBy("title").agg(F.sum("n").alias("requests_est"))
    return estimates.orderBy(F.col("requests_est").desc(), F.col("title").asc()).limit(n).select(
        "title", F.col("requests_est").cast("long")
    )


def approx_distinct_clients(requests: DataFrame, rsd: float = 0.005) -> DataFrame:
    """``day, requests, clients_est`` per UTC day: exact distinct requests and
    a HyperLogLog++ estimate of distinct clients (relative standard error
    ``rsd``), which needs a fixed few kilobytes per day and task.

    Copies of a log line are identical rows, so dropping repeated request
    ids first leaves the set of clients unchanged and makes the request
    count a plain count."""
    return (
        requests.dropDuplicates(["request_id"])
        .select(utc_day(F.col("requested_at")).alias("day"), "client_id")
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).cast("long").alias("requests"),
            F.approx_count_distinct("client_id", rsd).cast("long").alias("clients_est"),
        )
    )


# ---------------------------------------------------------------- the same results in SQL

TITLE_RESOLUTION_SQL = """
with r as (select distinct on (request_id) request_id, title from web_requests
  where route = '/recommendations'),
t as (select title, min(id) as seed_id from movie_catalog
  where id is not null and title is not null group by title)
select r.request_id, r.title, case when r.title is null or r.title = '' then 'empty_title'
  when t.seed_id is null then 'not_found' else 'ok' end as status,
  case when r.title is null or r.title = '' then null else t.seed_id end as seed_id
from r left join t on r.title = t.title
"""

TOP_TITLES_SQL = """
with r as (select distinct on (request_id) request_id, title from web_requests
  where route = '/recommendations' and title is not null and title <> '')
select row_number() over (order by count(*) desc, title asc)::bigint as rank, title,
  count(*)::bigint as requests
from r group by title order by rank limit 10
"""


def lookup_recommendations(requests: DataFrame, index: DataFrame, lists: DataFrame) -> DataFrame:
    """Answer recommendation requests from stored lists, without scanning the
    catalogue: each resolved request joins the title index (title to seed
    id) and then the stored lists keyed by seed id.

    ``index`` has ``title, seed_id``; ``lists`` has ``seed_id, rank, id,
    title, score``. A seed id stored more than once under different rows
    may have been listed from another of its rows than the title's own;
    :func:`recommend_requests` answers from the title's own row."""
    asked = titled_requests(requests).select("request_id", F.col("title").alias("_asked"))
    seeds = asked.join(
        index.select(F.col("title").alias("_asked"), "seed_id"), "_asked"
    ).select("request_id", "seed_id")
    return seeds.join(lists, "seed_id").select(
        "request_id", "seed_id", "rank", "id", "title", "score"
    )
