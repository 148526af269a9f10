"""Schemas of the movie data model.

A movie arrives as one JSON document with 25 fields. Integers are read as
64-bit and fractions as doubles so that budgets above 2^31 and large
revenues survive exactly. The stored catalogue keeps 21 flattened columns of
the document plus the movie ``id`` and ``poster_path``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

COLLECTION = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("poster_path", StringType()),
        StructField("backdrop_path", StringType()),
    ]
)

GENRE = StructType([StructField("id", LongType()), StructField("name", StringType())])

COMPANY = StructType(
    [
        StructField("id", LongType()),
        StructField("logo_path", StringType()),
        StructField("name", StringType()),
        StructField("origin_country", StringType()),
    ]
)

COUNTRY = StructType([StructField("iso_3166_1", StringType()), StructField("name", StringType())])

LANGUAGE = StructType(
    [
        StructField("english_name", StringType()),
        StructField("iso_639_1", StringType()),
        StructField("name", StringType()),
    ]
)

# The 25 fields of a movie document, in document order.
MOVIE = StructType(
    [
        StructField("adult", BooleanType()),
        StructField("backdrop_path", StringType()),
        StructField("belongs_to_collection", COLLECTION),
        StructField("budget", LongType()),
        StructField("genres", ArrayType(GENRE)),
        StructField("homepage", StringType()),
        StructField("id", LongType()),
        StructField("imdb_id", StringType()),
        StructField("original_language", StringType()),
        StructField("original_title", StringType()),
        StructField("overview", StringType()),
        StructField("popularity", DoubleType()),
        StructField("poster_path", StringType()),
        StructField("production_companies", ArrayType(COMPANY)),
        StructField("production_countries", ArrayType(COUNTRY)),
        StructField("release_date", StringType()),
        StructField("revenue", DoubleType()),
        StructField("runtime", LongType()),
        StructField("spoken_languages", ArrayType(LANGUAGE)),
        StructField("status", StringType()),
        StructField("tagline", StringType()),
        StructField("title", StringType()),
        StructField("video", BooleanType()),
        StructField("vote_average", DoubleType()),
        StructField("vote_count", LongType()),
    ]
)

# The typed record: the document with release_date as a calendar date.
TYPED_MOVIE = StructType(
    [
        StructField(f.name, DateType()) if f.name == "release_date" else f
        for f in MOVIE.fields
    ]
)

# The stored catalogue: 21 flattened document columns, then id and poster_path.
CATALOG = StructType(
    [
        StructField("adult", BooleanType()),
        StructField("belongs_to_collection", COLLECTION),
        StructField("name_collection", StringType()),
        StructField("budget", LongType()),
        StructField("genre_id", ArrayType(LongType())),
        StructField("genres_name", ArrayType(StringType())),
        StructField("original_language", StringType()),
        StructField("overview", StringType()),
        StructField("popularity", DoubleType()),
        StructField("name_production_company", ArrayType(StringType())),
        StructField("status", StringType()),
        StructField("id_production_company", ArrayType(LongType())),
        StructField("origin_country_production_company", ArrayType(StringType())),
        StructField("name_production_countries", ArrayType(StringType())),
        StructField("release_date", StringType()),
        StructField("revenue", DoubleType()),
        StructField("tagline", StringType()),
        StructField("title", StringType()),
        StructField("video", BooleanType()),
        StructField("vote_average", DoubleType()),
        StructField("vote_count", LongType()),
        StructField("id", LongType()),
        StructField("poster_path", StringType()),
    ]
)

CATALOG_COLUMNS = [f.name for f in CATALOG.fields]

# Messages as a stream source delivers them (the Kafka source's columns).
MESSAGES = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# One row per call the poller made to the movie API.
RESPONSES = StructType(
    [
        StructField("attempt_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("requested_at", TimestampType()),
        StructField("status", LongType()),
        StructField("body", StringType()),
        StructField("error", StringType()),
    ]
)

# One row per line of the web application's request log.
REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("requested_at", TimestampType()),
        StructField("client_id", LongType()),
        StructField("route", StringType()),
        StructField("title", StringType()),
        StructField("page", StringType()),
    ]
)

GENRE_LIST = StructType([StructField("genre_id", LongType()), StructField("name", StringType())])

LANGUAGE_LIST = StructType(
    [StructField("iso_639_1", StringType()), StructField("english_name", StringType())]
)

# A ranked recommendation list: one row per (seed, rank).
RECOMMENDATIONS = StructType(
    [
        StructField("seed_id", LongType()),
        StructField("rank", LongType()),
        StructField("id", LongType()),
        StructField("title", StringType()),
        StructField("score", LongType()),
    ]
)

TABLES = {
    "movie_catalog": CATALOG,
    "movie_messages": MESSAGES,
    "fetch_responses": RESPONSES,
    "web_requests": REQUESTS,
    "genre_list": GENRE_LIST,
    "language_list": LANGUAGE_LIST,
}
