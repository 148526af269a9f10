"""Keeping the stored catalogue clean and keyed.

The catalogue is append-only: the same movie id can be stored several
times, rows can repeat exactly, and unparseable messages leave all-null
rows. These jobs check it, compact it to one row per id, merge newer
messages into it, and index it by title.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinespark import schema as S
from cinespark.functions.columns import release_day
from cinespark.functions.parse import messages_to_catalog
from cinespark.operators.recommend import seed_row_order, unique_movies

# White space at either end of a text, as Unicode defines white space.
_PADDING = r"(?U)^\s+|\s+$"


def dedupe_catalog(catalog: DataFrame) -> DataFrame:
    """One row per non-null id: the row with most votes (nulls lowest).
    All-null rows and rows without id are dropped."""
    return unique_movies(catalog).select(*S.CATALOG_COLUMNS)


def newest_messages(messages: DataFrame) -> DataFrame:
    """Each movie id's newest parsed message (greatest timestamp, then
    partition, then offset), flattened, with ``updated_at``."""
    flat = messages_to_catalog(messages, keep=["timestamp", "partition", "offset"])
    w = Window.partitionBy("id").orderBy(
        F.col("timestamp").desc_nulls_last(),
        F.col("partition").desc_nulls_last(),
        F.col("offset").desc_nulls_last(),
    )
    return (
        flat.filter(F.col("id").isNotNull())
        .withColumn("_n", F.row_number().over(w))
        .filter(F.col("_n") == 1)
        .select(*S.CATALOG_COLUMNS, F.col("timestamp").alias("updated_at"))
    )


def merge_newest(current: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Merge keyed rows: per id, the row with the greatest ``updated_at``
    wins; rows without ``updated_at`` (stored before any message) lose to
    any message, and among themselves the one with most votes wins.

    Both inputs have the catalogue columns plus ``updated_at``. Merging the
    same arrivals twice gives the same table."""
    both = current.unionByName(arrivals)
    w = Window.partitionBy("id").orderBy(
        F.col("updated_at").desc_nulls_last(), *seed_row_order()
    )
    return (
        both.filter(F.col("id").isNotNull())
        .withColumn("_n", F.row_number().over(w))
        .filter(F.col("_n") == 1)
        .drop("_n")
    )


def upsert_catalog(catalog: DataFrame, messages: DataFrame) -> DataFrame:
    """The catalogue keyed by id, each movie holding its newest version:
    its newest message if it has one, else its stored row with most votes.
    ``updated_at`` is the winning message's timestamp (null for stored rows)."""
    stored = dedupe_catalog(catalog).withColumn("updated_at", F.lit(None).cast("timestamp"))
    return merge_newest(stored, newest_messages(messages))


def catalog_changes(catalog: DataFrame, messages: DataFrame) -> DataFrame:
    """``id, change``: each id arriving on the topic is ``new`` (not stored),
    ``unchanged`` (some stored row equals its newest message in all 23
    columns, null equal to null) or ``updated``."""
    newest = newest_messages(messages).drop("updated_at")
    stored = catalog.filter(F.col("id").isNotNull())
    # A stored row equal to the newest message, column by column, null-safe.
    same = [newest[c].eqNullSafe(stored[c]) for c in S.CATALOG_COLUMNS]
    equal = (
        newest.alias("n")
        .join(stored.alias("s"), reduce(lambda a, b: a & b, same), "left_semi")
        .select("id")
        .withColumn("_equal", F.lit(True))
    )
    known = stored.select("id").distinct().withColumn("_known", F.lit(True))
    return (
        newest.select("id")
        .join(known, "id", "left")
        .join(equal, "id", "left")
        .select(
            F.col("id"),
            F.when(F.col("_known").isNull(), F.lit("new"))
            .when(F.col("_equal").isNotNull(), F.lit("unchanged"))
            .otherwise(F.lit("updated"))
            .alias("change"),
        )
    )


def title_index(catalog: DataFrame) -> DataFrame:
    """``title, seed_id, movies``: each exact title held by a row with an id,
    the lowest such id (the movie a title request resolves to) and the
    number of distinct ids carrying it."""
    return (
        catalog.filter(F.col("id").isNotNull() & F.col("title").isNotNull())
        .groupBy("title")
        .agg(
            F.min("id").alias("seed_id"),
            F.countDistinct("id").cast("long").alias("movies"),
        )
    )


def duplicate_titles(catalog: DataFrame) -> DataFrame:
    """``title, movies, seed_id`` for titles shared by two or more ids."""
    return title_index(catalog).filter(F.col("movies") >= 2).select("title", "movies", "seed_id")


def unknown_genres(catalog: DataFrame, genres: DataFrame) -> DataFrame:
    """``genre_id, genre_name, rows``: (id, name) pairs stored in movies that
    the genre list lacks, such as case variants or missing names."""
    pairs = F.array_distinct(F.arrays_zip(F.col("genre_id"), F.col("genres_name")))
    stored = catalog.select(F.explode(pairs).alias("p")).select(
        F.col("p.genre_id").alias("genre_id"), F.col("p.genres_name").alias("genre_name")
    )
    # The genre list is a fixed lookup of a few dozen rows.
    known = F.broadcast(genres.select("genre_id", F.col("name").alias("genre_name")))
    complete = F.col("genre_id").isNotNull() & F.col("genre_name").isNotNull()
    # Pairs with a null member match no listed genre and skip the lookup.
    unknown = stored.filter(complete).join(known, ["genre_id", "genre_name"], "left_anti").unionByName(
        stored.filter(~complete)
    )
    return (
        unknown.groupBy("genre_id", "genre_name")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )


CHECKS = [
    "all_null",
    "null_id",
    "null_title",
    "padded_title",
    "null_genres",
    "empty_genres",
    "null_genre_name",
    "bad_release_date",
    "null_popularity",
    "null_rating",
    "repeated_id",
    "repeated_row",
]


def catalog_quality_report(catalog: DataFrame) -> DataFrame:
    """``check, rows, share``: catalogue rows failing each data rule, every
    rule listed even when none fails.

    One pass: identical rows are grouped once with their multiplicity, the
    row rules are evaluated per distinct row and weighted by it, and a
    second, much smaller grouping by id counts repeated ids."""
    cols = S.CATALOG_COLUMNS
    all_null = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols])
    title = F.col("title")
    genres = F.col("genres_name")
    row_checks = {
        "all_null": all_null,
        "null_id": F.col("id").isNull(),
        "null_title": title.isNull(),
        "padded_title": F.regexp_replace(title, _PADDING, "") != title,
        "null_genres": genres.isNull(),
        "empty_genres": F.size(genres) == 0,
        "null_genre_name": F.exists(genres, lambda x: x.isNull()),
        "bad_release_date": F.col("release_date").isNotNull()
        & release_day(F.col("release_date")).isNull(),
        "null_popularity": F.col("popularity").isNull(),
        "null_rating": F.col("vote_average").isNull(),
    }
    distinct_rows = catalog.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    weighted = distinct_rows.select(
        "id",
        "_n",
        *[
            (F.coalesce(cond, F.lit(False)).cast("long") * F.col("_n")).alias(name)
            for name, cond in row_checks.items()
        ],
    )
    per_id = weighted.groupBy("id").agg(
        F.sum("_n").alias("_rows"),
        F.sum(F.col("_n") - 1).alias("_beyond_first"),
        *[F.sum(name).alias(name) for name in row_checks],
    )
    totals = per_id.agg(
        F.sum("_rows").alias("total"),
        F.sum(
            F.when(F.col("id").isNotNull() & (F.col("_rows") > 1), F.col("_rows")).otherwise(0)
        ).alias("repeated_id"),
        F.sum("_beyond_first").alias("repeated_row"),
        *[F.sum(name).alias(name) for name in row_checks],
    ).first()
    # One row of totals; the report has one row per rule.
    r = totals.asDict()
    total = r["total"] or 0
    rows = [
        (name, int(r[name] or 0), (int(r[name] or 0) / total) if total else None)
        for name in CHECKS
    ]
    return catalog.sparkSession.createDataFrame(rows, "check string, rows bigint, share double")


# ---------------------------------------------------------------- the same results in SQL

TITLE_INDEX_SQL = """
select title, min(id) as seed_id, count(distinct id)::bigint as movies
from movie_catalog where id is not null and title is not null group by title
"""

SHARED_TITLES_SQL = """
select title, count(distinct id)::bigint as movies, min(id) as seed_id
from movie_catalog where id is not null and title is not null
group by title having count(distinct id) >= 2
"""

UNKNOWN_GENRE_PAIRS_SQL = """
with r as (select row_number() over () as rid, genre_id, genres_name from movie_catalog
  where genre_id is not null and genres_name is not null),
p as (select distinct rid, genre_id[i] as genre_id, genres_name[i] as genre_name
  from (select *, unnest(generate_series(1, greatest(len(genre_id), len(genres_name)))) as i from r))
select genre_id, genre_name, count(*)::bigint as rows from p
where not exists (select 1 from genre_list g where g.genre_id = p.genre_id and g.name = p.genre_name)
group by 1, 2
"""

_ALL_NULL = " and ".join(f"{c} is null" for c in S.CATALOG_COLUMNS)

QUALITY_COUNTS_SQL = f"""
with c as (select * from movie_catalog),
t as (select count(*) as total from c),
v as (
  select 'all_null' as "check", count(*) filter (where {_ALL_NULL}) as n from c
  union all select 'null_id', count(*) filter (where id is null) from c
  union all select 'null_title', count(*) filter (where title is null) from c
  union all select 'padded_title', count(*) filter (
    where regexp_replace(title, '^\\s+|\\s+$', '', 'g') <> title) from c
  union all select 'null_genres', count(*) filter (where genres_name is null) from c
  union all select 'empty_genres', count(*) filter (where len(genres_name) = 0) from c
  union all select 'null_genre_name', count(*) filter (
    where list_contains(list_transform(genres_name, lambda g: g is null), true)) from c
  union all select 'bad_release_date', count(*) filter (where release_date is not null and not coalesce(
    regexp_full_match(release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    and try_cast(release_date as date) is not null, false)) from c
  union all select 'null_popularity', count(*) filter (where popularity is null) from c
  union all select 'null_rating', count(*) filter (where vote_average is null) from c
  union all select 'repeated_id', coalesce(sum(n), 0) from (
    select count(*) as n from c where id is not null group by id having count(*) > 1)
  union all select 'repeated_row', (select count(*) from c) - (select count(*) from (select distinct * from c))
)
select "check", n::bigint as rows, case when total > 0 then n / total end as share from v, t
"""
