"""Chart tables and rollups over the stored catalogue.

Every catalogue row counts, repeated rows included, just as a chart counts
stored documents. All of these are single-pass aggregations: Spark combines
partial aggregates inside each task before shuffling, so a genre or
language holding a third of all rows costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinespark.functions.columns import distinct_names, release_day

GRAINS = ("year", "month", "day")


def release_distribution(catalog: DataFrame, grain: str = "year") -> DataFrame:
    """``period, movies``: rows per release year, month or day. Only exact,
    real ``yyyy-MM-dd`` dates count; ``period`` is the period's first day."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    day = release_day(F.col("release_date"))
    period = day if grain == "day" else F.trunc(day, grain)
    return (
        catalog.select(period.alias("period"))
        .filter(F.col("period").isNotNull())
        .groupBy("period")
        .agg(F.count(F.lit(1)).cast("long").alias("movies"))
    )


def _top_rows(catalog: DataFrame, value: str, n: int) -> DataFrame:
    order = [
        F.col(value).desc_nulls_last(),
        F.col("id").asc_nulls_last(),
        F.col("title").asc_nulls_last(),
    ]
    # orderBy + limit plans as a top-k: each task keeps n rows.
    top = catalog.select("id", "title", value).orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("long").alias("rank"), "id", "title", value
    )


def top_popular(catalog: DataFrame, n: int = 10) -> DataFrame:
    """``rank, id, title, popularity``: the ``n`` most popular rows."""
    return _top_rows(catalog, "popularity", n)


def top_voted(catalog: DataFrame, n: int = 10) -> DataFrame:
    """``rank, id, title, vote_count``: the ``n`` rows with most votes."""
    return _top_rows(catalog, "vote_count", n)


def genre_ratings(catalog: DataFrame) -> DataFrame:
    """``genre, movies, avg_rating``: a row counts once in each distinct
    genre name it lists; the mean is over its non-null ratings."""
    return (
        catalog.select(
            F.explode(distinct_names(F.col("genres_name"))).alias("genre"), "vote_average"
        )
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).cast("long").alias("movies"),
            F.avg("vote_average").alias("avg_rating"),
        )
    )


def genre_trends(catalog: DataFrame) -> DataFrame:
    """``genre, year, movies, avg_rating``: :func:`genre_ratings` by year of release.

    Rows without a valid release date are left out, as are years without movies."""
    dated = catalog.withColumn("year", F.year(release_day(F.col("release_date"))).cast("long")).where("year is not null")
    return (
        dated.select(F.explode(distinct_names(F.col("genres_name"))).alias("genre"), "year", "vote_average")
        .groupBy("genre", "year")
        .agg(F.count(F.lit(1)).alias("movies"), F.avg("vote_average").alias("avg_rating"))
    )


def language_distribution(catalog: DataFrame) -> DataFrame:
    """``language, movies, share`` over rows with a language; codes compare
    exactly, and the shares sum to 1."""
    with_language = catalog.filter(F.col("original_language").isNotNull())
    counts = with_language.groupBy(F.col("original_language").alias("language")).agg(
        F.count(F.lit(1)).cast("long").alias("movies")
    )
    # The total is one number; with no rows there are no shares to give.
    total = with_language.count()
    share = F.col("movies") / F.lit(float(total)) if total else F.lit(None)
    return counts.select("language", "movies", share.cast("double").alias("share"))


def genre_cooccurrence(catalog: DataFrame) -> DataFrame:
    """``genre_a, genre_b, movies``: rows listing both names of each pair of
    different genres, with ``genre_a`` first in code-point order."""
    names = distinct_names(F.col("genres_name"))
    pairs = F.flatten(
        F.transform(
            names,
            lambda a: F.transform(
                F.filter(names, lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b"))
            ),
        )
    )
    return (
        catalog.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.a").alias("genre_a"), F.col("p.b").alias("genre_b"))
        .agg(F.count(F.lit(1)).cast("long").alias("movies"))
    )


def _member_rollup(
    catalog: DataFrame, members: Column, key: str, total_col: str, total_name: str
) -> DataFrame:
    distinct_members = F.array_distinct(F.filter(members, lambda x: x.isNotNull()))
    return (
        catalog.select(F.explode(distinct_members).alias(key), "vote_average", total_col)
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).cast("long").alias("movies"),
            F.avg("vote_average").alias("avg_rating"),
            F.coalesce(F.sum(total_col), F.lit(0)).alias(total_name),
        )
    )


def company_rollup(catalog: DataFrame) -> DataFrame:
    """``company_id, movies, avg_rating, total_revenue`` per production company."""
    out = _member_rollup(
        catalog, F.col("id_production_company"), "company_id", "revenue", "total_revenue"
    )
    return out.select(
        F.col("company_id").cast("long"), "movies", "avg_rating",
        F.col("total_revenue").cast("double"),
    )


def country_rollup(catalog: DataFrame) -> DataFrame:
    """``country, movies, avg_rating, total_budget`` per production country."""
    out = _member_rollup(
        catalog, F.col("name_production_countries"), "country", "budget", "total_budget"
    )
    return out.select("country", "movies", "avg_rating", F.col("total_budget").cast("long"))


def collection_rollup(catalog: DataFrame) -> DataFrame:
    """``collection_id, movies, avg_rating, total_revenue`` per collection."""
    return (
        catalog.filter(F.col("belongs_to_collection.id").isNotNull())
        .groupBy(F.col("belongs_to_collection.id").alias("collection_id"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("movies"),
            F.avg("vote_average").alias("avg_rating"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).cast("double").alias("total_revenue"),
        )
        .select(F.col("collection_id").cast("long"), "movies", "avg_rating", "total_revenue")
    )


def yearly_finance(catalog: DataFrame) -> DataFrame:
    """``year, movies, total_budget, total_revenue`` per release year; zero
    budgets and revenues mean unknown and are not summed."""
    day = release_day(F.col("release_date"))
    return (
        catalog.select(
            F.year(day).cast("long").alias("year"),
            F.when(F.col("budget") > 0, F.col("budget")).alias("budget"),
            F.when(F.col("revenue") > 0, F.col("revenue")).alias("revenue"),
        )
        .filter(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).cast("long").alias("movies"),
            F.coalesce(F.sum("budget"), F.lit(0)).cast("long").alias("total_budget"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).cast("double").alias("total_revenue"),
        )
    )


def approx_popularity_quantiles(catalog: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``genre, movies, p50, p90, p99`` of popularity per genre.

    ``percentile_approx`` keeps a bounded sketch per genre and task, so a
    genre holding a third of the rows costs no more memory than a small one.
    Each value is an actual popularity whose rank is within ``n / accuracy``
    of the exact quantile's rank.
    """
    probs = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    q = (
        catalog.filter(F.col("popularity").isNotNull())
        .select(F.explode(distinct_names(F.col("genres_name"))).alias("genre"), "popularity")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).cast("long").alias("movies"),
            F.percentile_approx("popularity", probs, accuracy).alias("q"),
        )
    )
    return q.select(
        "genre",
        "movies",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


# ---------------------------------------------------------------- the same results in SQL
#
# DuckDB statements of the same results over the tables as views, used to
# check the jobs above.

_GENRES = "list_distinct(list_filter(genres_name, lambda x: x is not null))"
_VALID_DAY = (
    "case when regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "then try_cast(release_date as date) end"
)

RELEASE_BY_YEAR_SQL = f"""
select date_trunc('year', d)::date as period, count(*)::bigint as movies
from (select {_VALID_DAY} as d from movie_catalog) where d is not null group by 1
"""

TOP_POPULAR_SQL = """
select row_number() over (order by popularity desc nulls last, id asc nulls last,
  title asc nulls last)::bigint as rank, id, title, popularity
from movie_catalog order by rank limit 10
"""

TOP_VOTED_SQL = """
select row_number() over (order by vote_count desc nulls last, id asc nulls last,
  title asc nulls last)::bigint as rank, id, title, vote_count
from movie_catalog order by rank limit 10
"""

GENRE_RATINGS_SQL = f"""
select genre, count(*)::bigint as movies, avg(vote_average) as avg_rating
from (select unnest({_GENRES}) as genre, vote_average from movie_catalog) group by genre
"""

GENRE_YEARS_SQL = f"""
select genre, year(d)::bigint as year, count(*)::bigint as movies, avg(vote_average) as avg_rating
from (select unnest({_GENRES}) as genre, {_VALID_DAY} as d, vote_average from movie_catalog)
where d is not null group by all
"""

LANGUAGE_SHARES_SQL = """
select original_language as language, count(*)::bigint as movies,
  count(*) / sum(count(*)) over () as share
from movie_catalog where original_language is not null group by 1
"""

GENRE_PAIRS_SQL = f"""
with r as (select row_number() over () as rid, {_GENRES} as gs from movie_catalog),
e as (select rid, unnest(gs) as g from r)
select a.g as genre_a, b.g as genre_b, count(*)::bigint as movies
from e a join e b on a.rid = b.rid and a.g < b.g group by 1, 2
"""

COMPANY_TOTALS_SQL = """
select company_id, count(*)::bigint as movies, avg(vote_average) as avg_rating,
  coalesce(sum(revenue), 0)::double as total_revenue
from (select unnest(list_distinct(list_filter(id_production_company, lambda x: x is not null)))
  as company_id, vote_average, revenue from movie_catalog) group by 1
"""

COUNTRY_TOTALS_SQL = """
select country, count(*)::bigint as movies, avg(vote_average) as avg_rating,
  coalesce(sum(budget), 0)::bigint as total_budget
from (select unnest(list_distinct(list_filter(name_production_countries, lambda x: x is not null)))
  as country, vote_average, budget from movie_catalog) group by 1
"""

COLLECTION_TOTALS_SQL = """
select belongs_to_collection.id as collection_id, count(*)::bigint as movies,
  avg(vote_average) as avg_rating, coalesce(sum(revenue), 0)::double as total_revenue
from movie_catalog where belongs_to_collection.id is not null group by 1
"""

YEARLY_TOTALS_SQL = f"""
select year(d)::bigint as year, count(*)::bigint as movies,
  coalesce(sum(case when budget > 0 then budget end), 0)::bigint as total_budget,
  coalesce(sum(case when revenue > 0 then revenue end), 0)::double as total_revenue
from (select {_VALID_DAY} as d, budget, revenue from movie_catalog) where d is not null group by 1
"""
