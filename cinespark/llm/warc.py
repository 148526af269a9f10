"""Derived WARC records: metadata and plain text for every archived response.

For each response one ``metadata`` and one ``conversion`` record are built.
Both name the response they were made from (its record id, address, date and
payload digest), so a text can be traced back to its page. Every record is
one row and needs no other, so the job is a single pass without a shuffle.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

CRLF = "\r\n"

#: Parts of a page that hold no text, elements that end a line, and all other tags.
NO_TEXT = r"(?is)<!--.*?-->|<(script|style|noscript|template|head)\b[^>]*+>.*?</\1\s*+>"
LINE_END = r"(?i)</?(?:p|br|div|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|blockquote|pre)\b[^>]*+>"
TAG = r"</?[A-Za-z!][^>]*+>"
TITLE = r"(?is)<title\b[^>]*+>(.*?)</title\s*+>"
LINK = r"(?i)<a\b[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]++)"


@F.pandas_udf(StringType())
def unescape(texts: pd.Series) -> pd.Series:
    """Replace character references by their characters."""
    return texts.map(html.unescape, na_action="ignore")


def page_text(page: Column) -> Column:
    """The visible text of a page: one line per block, runs of white space as one space."""
    bare = F.regexp_replace(F.regexp_replace(F.regexp_replace(page, r"\s+", " "), NO_TEXT, " "), LINE_END, "\n")
    text = unescape(F.regexp_replace(bare, TAG, ""))
    return F.trim(F.regexp_replace(F.regexp_replace(text, r"[^\S\n]+", " "), r"(?: *\n *)+", "\n"), F.lit(" \n"))


def digest(block: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(F.encode(block, "UTF-8"), 256))


def record_id(*parts: Column) -> Column:
    """A record id that is the same in every run, made from a hash of its parts."""
    code = F.md5(F.to_json(F.struct(*[part.cast("string").alias(f"p{i}") for i, part in enumerate(parts)])))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(code, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def derive(pages: DataFrame, date: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Two records for each page: its metadata and its plain text.

    Returns the id, ``record_type``, ``record_id``, ``refers_to``,
    ``target_uri``, ``source_digest``, ``block_digest``, ``content_length``,
    ``block`` and ``record``, the whole record as text without the blank
    lines that follow it in a file. ``date`` is the time of derivation as
    WARC writes it. A page without a body counts as empty and still gives
    both records; a missing address is left out of the headers. Repeated
    pages give repeated records. Other columns take no part.
    """
    response = pages.select(
        F.col(id_col).alias("_id"),
        F.regexp_replace(F.col(url_col), r"[\x00-\x20]+", "%20").alias("target_uri"),
        F.coalesce(F.col(html_col), F.lit("")).alias("page"),
    ).select(
        "_id", "target_uri", "page", record_id(F.lit("response"), F.col("_id"), F.col("target_uri")).alias("refers_to"), digest(F.col("page")).alias("source_digest")
    )
    title = F.trim(F.regexp_replace(unescape(F.regexp_extract("page", TITLE, 1)), r"\s+", " "))
    links = F.transform(F.regexp_extract_all("page", F.lit(LINK), F.lit(1)), lambda link: F.concat(F.lit("outlink: "), link, F.lit(CRLF)))
    metadata = F.concat(F.lit("title: "), title, F.lit(CRLF), F.array_join(links, ""))
    kinds = F.array(
        F.struct(F.lit("metadata").alias("record_type"), F.lit("application/warc-fields").alias("content_type"), metadata.alias("block")),
        F.struct(F.lit("conversion").alias("record_type"), F.lit("text/plain; charset=UTF-8").alias("content_type"), page_text(F.col("page")).alias("block")),
    )
    records = response.select("*", F.explode(kinds).alias("kind")).select("*", "kind.*")
    records = (
        records.withColumn("record_id", record_id(F.col("record_type"), F.col("_id"), F.col("target_uri")))
        .withColumn("block_digest", digest(F.col("block")))
        .withColumn("content_length", F.octet_length("block").cast("long"))
    )
    headers = {
        "WARC-Type": F.col("record_type"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Refers-To": F.col("refers_to"),
        "WARC-Target-URI": F.col("target_uri"),
        "WARC-Date": F.lit(date),
        "WARC-Source-Payload-Digest": F.col("source_digest"),
        "WARC-Block-Digest": F.col("block_digest"),
        "Content-Type": F.col("content_type"),
        "Content-Length": F.col("content_length").cast("string"),
    }
    lines = F.concat_ws(CRLF, F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()])
    return records.select(
        F.col("_id").alias(id_col),
        "record_type",
        "record_id",
        "refers_to",
        "target_uri",
        "source_digest",
        "block_digest",
        "content_length",
        "block",
        F.concat(lines, F.lit(CRLF * 2), F.col("block")).alias("record"),
    )


def write_files(records: DataFrame, path: str) -> None:
    """Write the records as compressed WARC files below ``path``."""
    records.select("record").write.option("lineSep", CRLF * 2).option("compression", "gzip").text(path)
