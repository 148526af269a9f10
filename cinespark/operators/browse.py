"""Browsing the catalogue by popularity, and the web routes that serve it.

Every catalogue row is listed, repeated and all-null rows included, ordered
by popularity descending, then id and title ascending, nulls last in each.
Rows equal in all three keys are identical in every listed column, so their
order among themselves does not show.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinespark.functions.columns import page_number
from cinespark.plans.ranking import global_rank

# Pages whose last row lies at most this deep are cut with a top-k sort
# (each task keeps only the first rows); deeper pages use the distributed
# ranking so that no task ever holds more than this many rows.
TOP_K_DEPTH = 100_000

PAGE_SIZE = 10


def browse_order() -> list[Column]:
    return [
        F.col("popularity").desc_nulls_last(),
        F.col("id").asc_nulls_last(),
        F.col("title").asc_nulls_last(),
    ]


def _listing(catalog: DataFrame) -> DataFrame:
    return catalog.select("id", "title", "popularity")


def _empty_page(catalog: DataFrame) -> DataFrame:
    return _listing(catalog).limit(0).select(
        F.lit(None).cast("long").alias("rank"), "id", "title", "popularity"
    )


def browse_ranking(catalog: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """The whole popularity ranking with page numbers, for serving any page
    by lookup: ``rank, page, id, title, popularity``."""
    ranked = global_rank(_listing(catalog), browse_order())
    return ranked.select(
        "rank",
        F.ceil(F.col("rank") / F.lit(page_size)).cast("long").alias("page"),
        "id",
        "title",
        "popularity",
    )


def browse_page(catalog: DataFrame, page: int = 1, page_size: int = PAGE_SIZE) -> DataFrame:
    """One 1-based page: ``rank, id, title, popularity``. A page past the end
    is empty; a page or size below 1 gives no rows."""
    if page < 1 or page_size < 1:
        return _empty_page(catalog)
    start = (page - 1) * page_size
    if start + page_size >= 2**63:
        # No table holds that many rows.
        return _empty_page(catalog)
    if start + page_size <= TOP_K_DEPTH:
        # At most TOP_K_DEPTH rows reach the final task, so numbering them
        # there is bounded work.
        cut = _listing(catalog).orderBy(*browse_order()).offset(start).limit(page_size)
        w = Window.orderBy(*browse_order())
        return cut.select(
            (F.row_number().over(w) + F.lit(start)).cast("long").alias("rank"),
            "id",
            "title",
            "popularity",
        )
    ranked = global_rank(_listing(catalog), browse_order())
    return ranked.filter(
        (F.col("rank") > F.lit(start)) & (F.col("rank") <= F.lit(start + page_size))
    ).select("rank", "id", "title", "popularity")


def total_pages(total_movies: Column, page: Column, page_size: int) -> Column:
    """Pages needed for all rows, except 1 whenever the page asked for is empty.

    Page p is empty when (p - 1) * size >= total, that is when p - 1 is at
    least the number of full-or-partial pages; comparing that way cannot
    overflow for any 64-bit page number."""
    pages = F.ceil(total_movies / F.lit(page_size)).cast("long")
    empty = (page - 1) >= pages
    return F.when(empty, F.lit(1).cast("long")).otherwise(pages)


def page_count(catalog: DataFrame, page: int = 1, page_size: int = PAGE_SIZE) -> DataFrame:
    """``total_movies, total_pages`` shown beside a page; no rows when the
    page or size is below 1."""
    counted = catalog.agg(F.count(F.lit(1)).alias("total_movies"))
    out = counted.select(
        F.col("total_movies").cast("long"),
        total_pages(F.col("total_movies"), F.lit(page), max(page_size, 1)).alias("total_pages"),
    )
    if page < 1 or page_size < 1:
        return out.limit(0)
    return out


def browse_requests(requests: DataFrame) -> DataFrame:
    """Home-page requests, each logged request once, with its page number
    (null when invalid)."""
    return (
        requests.filter(F.col("route") == "/")
        .dropDuplicates(["request_id"])
        .select("request_id", page_number(F.col("page")).alias("page"))
    )


def serve_browse_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Answer every logged home-page request with the ids on its page and the
    page count: ``request_id, status, page, total_pages, ids``."""
    asked = browse_requests(requests)
    total = catalog.count()
    ranking = browse_ranking(catalog, PAGE_SIZE)
    # Only pages someone asked for are assembled; each holds at most ten ids.
    wanted = asked.filter(F.col("page").isNotNull()).select("page").distinct()
    pages = (
        ranking.join(wanted, "page", "left_semi")
        .groupBy("page")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "id"))).alias("_rows"))
        .select("page", F.transform("_rows", lambda r: r["id"]).alias("ids"))
    )
    ok = F.col("page").isNotNull()
    # Invalid pages (null) skip the join instead of sharing one null key.
    answered = asked.filter(ok).join(pages, "page", "left").unionByName(
        asked.filter(~ok).withColumn("ids", F.lit(None).cast("array<bigint>"))
    )
    return answered.select(
        "request_id",
        F.when(ok, F.lit("ok")).otherwise(F.lit("bad_page")).alias("status"),
        F.col("page").cast("long"),
        F.when(ok, total_pages(F.lit(total), F.col("page"), PAGE_SIZE)).alias("total_pages"),
        F.when(ok, F.coalesce(F.col("ids"), F.array().cast("array<bigint>"))).alias("ids"),
    )


def request_outcomes(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """What the web app answered each logged request: ``ok``, ``bad_page``,
    ``redirect`` (no title), ``not_found`` (unknown title) or ``no_route``.

    Only recommendation requests naming a title are joined to the titles;
    the rest (a large share of the log, all without title) never enter the
    join, where they would all share one null key."""
    known = (
        catalog.filter(F.col("id").isNotNull() & F.col("title").isNotNull())
        .select("title")
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    logged = requests.dropDuplicates(["request_id"]).select(
        "request_id", "route", "title", page_number(F.col("page")).alias("_page")
    )
    titled = (F.col("route") == "/recommendations") & F.col("title").isNotNull() & (
        F.col("title") != ""
    )
    looked_up = logged.filter(titled).join(known, "title", "left")
    rest = logged.filter(~F.coalesce(titled, F.lit(False))).withColumn(
        "_known", F.lit(None).cast("boolean")
    )
    joined = looked_up.unionByName(rest)
    valid_page = F.col("_page").isNotNull()
    outcome = (
        F.when(
            F.col("route") == "/",
            F.when(valid_page, F.lit("ok")).otherwise(F.lit("bad_page")),
        )
        .when(
            F.col("route") == "/recommendations",
            F.when(F.col("title").isNull() | (F.col("title") == ""), F.lit("redirect"))
            .when(F.col("_known").isNull(), F.lit("not_found"))
            .when(~valid_page, F.lit("bad_page"))
            .otherwise(F.lit("ok")),
        )
        .otherwise(F.lit("no_route"))
    )
    return joined.select("request_id", "route", outcome.alias("outcome"))


# ---------------------------------------------------------------- the same results in SQL

FIRST_PAGE_SQL = """
select row_number() over (order by popularity desc nulls last, id asc nulls last,
  title asc nulls last)::bigint as rank, id, title, popularity
from movie_catalog order by rank limit 10
"""

PAGE_COUNT_SQL = """
select count(*)::bigint as total_movies,
  case when count(*) = 0 then 1 else ceil(count(*) / 10.0) end::bigint as total_pages
from movie_catalog
"""

FULL_RANKING_SQL = """
select rank, ceil(rank / 10.0)::bigint as page, id, title, popularity from (
  select row_number() over (order by popularity desc nulls last, id asc nulls last,
    title asc nulls last)::bigint as rank, id, title, popularity from movie_catalog)
"""

REQUEST_OUTCOMES_SQL = r"""
with r as (select distinct on (request_id) * from web_requests),
p as (select *, case when page is null then 1
  when regexp_full_match(page, '\s*[+-]?[0-9]+\s*')
  then try_cast(trim(page, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) as bigint) end as n
  from r),
t as (select distinct title from movie_catalog where id is not null and title is not null)
select request_id, route, case
  when route = '/' then case when n >= 1 then 'ok' else 'bad_page' end
  when route = '/recommendations' then case
    when p.title is null or p.title = '' then 'redirect'
    when p.title not in (select title from t) then 'not_found'
    when n is null or n < 1 then 'bad_page' else 'ok' end
  else 'no_route' end as outcome
from p
"""

SERVED_PAGES_SQL = r"""
with r as (select distinct on (request_id) request_id, page from web_requests where route = '/'),
p as (select request_id, case when page is null then 1
  when regexp_full_match(page, '\s*[+-]?[0-9]+\s*')
  then try_cast(trim(page, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) as bigint) end as n
  from r),
k as (select row_number() over (order by popularity desc nulls last, id asc nulls last,
  title asc nulls last) as rk, id from movie_catalog),
g as (select ceil(rk / 10.0)::bigint as pg, list(id order by rk) as ids from k group by 1),
t as (select count(*) as total from movie_catalog)
select request_id, case when n >= 1 then 'ok' else 'bad_page' end as status,
  case when n >= 1 then n end as page,
  case when n >= 1 then case when n - 1 >= ceil(total / 10.0) then 1
    else ceil(total / 10.0) end end::bigint as total_pages,
  case when n >= 1 then coalesce(g.ids, []) end as ids
from p cross join t left join g on g.pg = p.n and p.n >= 1
"""
