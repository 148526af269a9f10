"""Parsing movie documents and flattening them into catalogue columns.

All of it is built from Spark's JSON expressions, so parsing runs inside the
JVM, column by column, with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from cinespark import schema as S

CORRUPT = "_corrupt_record"

# Quoted "NaN" or "Infinity" would otherwise be accepted for a number field,
# and strings in single quotes for JSON.
_JSON_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "mode": "PERMISSIVE",
}

_MOVIE_WITH_CORRUPT = StructType(list(S.MOVIE.fields) + [StructField(CORRUPT, StringType())])


def message_text(value: Column) -> Column:
    """A message value (bytes) as UTF-8 text."""
    return value.cast("string")


def _enclosed(text: Column) -> Column:
    """The text as the value ``v`` of an object that ends with ``"end":true``.

    The parser stops after the first complete value, so text behind it would
    go unseen; inside this object everything has to parse up to the end.
    """
    return F.concat(F.lit('{"v":'), text, F.lit(',"end":true}'))


def parse_movie(text: Column) -> Column:
    """Parse JSON text into the 25-field movie struct.

    Unknown keys are ignored and missing keys give null. A field whose JSON
    kind its type cannot take is null while the other fields stay. Text that
    is not one JSON object from start to end, and null or empty text, gives a
    null struct, whose fields read as null.
    """
    enclosed = StructType([StructField("v", S.MOVIE), StructField("end", BooleanType())])
    parsed = F.from_json(F.when(is_json_object(text), _enclosed(text)), enclosed, _JSON_OPTIONS)
    return parsed.getField("v")


def parse_movie_checked(text: Column) -> Column:
    """As :func:`parse_movie`, plus a ``_corrupt_record`` field holding the
    raw text whenever any field could not be read."""
    return F.from_json(
        text, _MOVIE_WITH_CORRUPT, {**_JSON_OPTIONS, "columnNameOfCorruptRecord": CORRUPT}
    )


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one JSON object from start to end.

    The keys of the enclosing object show that nothing follows the value or
    closes the enclosing object early; the strict parse refuses single quotes
    and raw control characters.
    """
    whole = _enclosed(text)
    keys = F.json_object_keys(whole) == F.array(F.lit("v"), F.lit("end"))
    strict = F.from_json(whole, "v string, end boolean", _JSON_OPTIONS)
    is_object = F.json_object_keys(text).isNotNull()
    return F.coalesce(is_object & keys & strict.getField("end"), F.lit(False))


def collection_columns(movie: Column) -> list[Column]:
    """The collection struct kept whole, and its name lifted out."""
    return [
        movie.getField("belongs_to_collection").alias("belongs_to_collection"),
        movie.getField("belongs_to_collection").getField("name").alias("name_collection"),
    ]


def attribute_arrays(movie: Column) -> dict[str, Column]:
    """Arrays of structs turned into parallel arrays of one field each.

    Order, length, empty arrays and null elements are kept: selecting a field
    of an array of structs does exactly that, with no explode.
    """
    genres = movie.getField("genres")
    companies = movie.getField("production_companies")
    countries = movie.getField("production_countries")
    return {
        "genre_id": genres.getField("id"),
        "genres_name": genres.getField("name"),
        "name_production_company": companies.getField("name"),
        "id_production_company": companies.getField("id"),
        "origin_country_production_company": companies.getField("origin_country"),
        "name_production_countries": countries.getField("name"),
    }


def catalog_columns(movie: Column) -> list[Column]:
    """The 23 catalogue columns of a parsed movie struct, in stored order."""
    arrays = attribute_arrays(movie)
    coll, coll_name = collection_columns(movie)
    by_name = {
        "belongs_to_collection": coll,
        "name_collection": coll_name,
        **{k: v.alias(k) for k, v in arrays.items()},
    }
    return [
        by_name.get(name, movie.getField(name).alias(name)) for name in S.CATALOG_COLUMNS
    ]


def flatten_catalog(movies: DataFrame, movie_col: str = "movie") -> DataFrame:
    """One catalogue row per parsed movie, in one projection."""
    return movies.select(catalog_columns(F.col(movie_col)))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Message values as text; key and metadata are dropped."""
    return messages.select(message_text(F.col("value")).alias("value"))


def messages_to_catalog(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse and flatten every message: one catalogue row per message.

    Unparseable values give all-null rows rather than being dropped, so the
    output always accounts for every input row. ``keep`` names message
    columns (such as ``timestamp``) to carry along after the 23 columns.
    """
    keep = keep or []
    # Exploding an array of one keeps filters on the result from being moved
    # before the parse, where they would parse every message a second time.
    parsed = messages.select(
        F.explode(F.array(parse_movie(message_text(F.col("value"))))).alias("movie"), *[F.col(c) for c in keep]
    )
    return parsed.select(*catalog_columns(F.col("movie")), *[F.col(c) for c in keep])


def typed_movie(movie: Column) -> Column:
    """The full movie struct with release_date as a calendar date."""
    from cinespark.functions.columns import release_day

    fields = []
    for f in S.MOVIE.fields:
        value = movie.getField(f.name)
        if f.name == "release_date":
            value = release_day(value)
        fields.append(value.alias(f.name))
    return F.struct(*fields)


def encode_movie(movies: DataFrame) -> DataFrame:
    """Movie records (the 25 document fields) as topic messages: ``key`` is
    the movie id in decimal (null without id), ``value`` the record as UTF-8
    JSON. Keying by id spreads movies over a topic's partitions and keeps
    each movie's versions in order."""
    fields = [F.col(f.name) for f in S.MOVIE.fields]
    return movies.select(
        F.col("id").cast("string").cast("binary").alias("key"),
        F.to_json(F.struct(*fields)).cast("binary").alias("value"),
    )
