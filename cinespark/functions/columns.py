"""Column expressions shared by the jobs.

Each function returns a Spark ``Column`` built from built-in expressions, so
it runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIXED_ONE = 1_000_000

# Fixed-point values take up to half the range of a 64-bit integer, so that
# twice a value, and the difference of two, still fit.
FIXED_LIMIT = 4.6e12

# Exactly yyyy-MM-dd: four-digit year, two-digit month and day.
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# A page argument: optional sign and ASCII digits, white space around it.
_PAGE_SHAPE = r"(?U)^\s*([+-]?[0-9]+)\s*$"


def fixed6(x: Column) -> Column:
    """``x`` rounded to six decimals, as a whole number of millionths.

    Comparing these integers is exact where doubles are not: 0.8 * 12.0 is
    slightly above 9.6 in binary floating point, but 4 * 12000000 equals
    5 * 9600000. NaN and values that 64 bits cannot hold (from 4.6e12) count
    as unknown (null).
    """
    return F.when(
        (F.abs(x) < F.lit(FIXED_LIMIT)) & ~F.isnan(x), F.round(x * F.lit(1e6)).cast("long")
    )


def release_day(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a date; anything else, or an impossible day
    such as 2020-02-30, gives null."""
    return F.when(text.rlike(_DATE_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))


def is_valid_release_date(text: Column) -> Column:
    return release_day(text).isNotNull()


def page_number(text: Column) -> Column:
    """The page a request asks for: null text means page 1; text that is not
    a whole number from 1 up to 2^63 - 1 gives null (an invalid page)."""
    digits = F.regexp_extract(text, _PAGE_SHAPE, 1)
    value = F.when(text.rlike(_PAGE_SHAPE), digits.try_cast("bigint"))
    return F.when(text.isNull(), F.lit(1).cast("long")).otherwise(
        F.when(value >= 1, value)
    )


def distinct_names(names: Column) -> Column:
    """Distinct non-null elements of a string array; null gives an empty array."""
    return F.array_distinct(
        F.filter(F.coalesce(names, F.array().cast("array<string>")), lambda x: x.isNotNull())
    )


def description(title: Column, overview: Column) -> Column:
    """Title and overview joined by `` - ``, leaving out null parts."""
    return F.concat_ws(" - ", title, overview)


def genre_label(names: Column) -> Column:
    """Genre names joined by ``, ``; a null name reads ``None``; none gives ''."""
    return F.coalesce(F.array_join(names, ", ", "None"), F.lit(""))


def overview_head(text: Column, width: int = 100) -> Column:
    """The visible part of an overview: whole up to ``width`` characters,
    else the first ``width`` followed by ``...``; missing gives ``N/A``."""
    return (
        F.when(text.isNull() | (text == ""), F.lit("N/A"))
        .when(F.length(text) <= width, text)
        .otherwise(F.concat(F.substring(text, 1, width), F.lit("...")))
    )


def overview_rest(text: Column, width: int = 100) -> Column:
    """The hidden remainder of an overview longer than ``width`` characters."""
    return F.when(F.length(text) > width, F.substr(text, F.lit(width + 1)))


def poster_url(path: Column, base: Column, placeholder: Column) -> Column:
    """Image base followed by the poster path, else the placeholder."""
    return F.when(path.isNotNull() & (path != ""), F.concat(base, path)).otherwise(placeholder)


def collection_poster_url(collection: Column, base: Column, placeholder: Column) -> Column:
    """The collection's poster for list cards; no collection gives the
    placeholder, a collection without poster gives the bare base."""
    return F.when(
        collection.isNotNull(),
        F.concat(base, F.coalesce(collection.getField("poster_path"), F.lit(""))),
    ).otherwise(placeholder)


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)
