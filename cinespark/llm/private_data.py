"""Personal data in texts, and the words that give it away.

Email addresses, IP addresses, payment cards and phone numbers are found by
pattern and checked. Each distinct value is a protected entity. A word in the
same document is a risk if it tells which entity is meant: over the whole
corpus the pointwise mutual information of word and entity is compared with
the information content of the entity. A word that carries nearly all of it
is marked wherever it stands, also in texts without the entity, to be
generalised there.

Everything is built from column functions, so texts never leave the JVM.
Counts are summed before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinespark.plans.storage import cut_lineage

#: Kinds of personal data in the order in which spans of equal start are listed,
#: each with its pattern. Possessive parts and the test of the character before
#: keep the search linear on long runs; \G lets a match begin where one ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TERM = "term"
KINDS = [*PATTERNS, TERM]

#: A number up to 255, leading zeros allowed, and an address of four.
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
ADDRESS = rf"^{OCTET}(?:\.{OCTET}){{3}}$"

#: Words that may give an entity away: whole words of four letters and more,
#: and shorter ones that may be names, in capitals or a script without them.
WORD = r"(?<!\p{L})(?:\p{L}{4,}+|[\p{Lu}\p{Lt}\p{Lo}]\p{L}*+)"
#: Share of an entity's information that a word must carry.
DISCLOSURE = 0.9

#: Disclosing words, and documents that hold some, that are broadcast at most;
#: more are joined by a shuffle.
BROADCAST_TERMS = 500_000
BROADCAST_DOCUMENTS = 500_000

#: Set around matches to find their places; it is replaced where a text holds it.
MARK = "\u0001"

SPAN = "struct<start:int,end:int,value:string>"


def matches(text: Column, pattern: str, wanted: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """The wanted ones of all leftmost non-overlapping matches as an array of (start, end, value), in code points."""
    marked = F.regexp_replace(F.translate(text, MARK, "�"), F.lit(pattern), F.lit(f"{MARK}$0{MARK}"))
    state = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.char_length(part)
        span = F.struct(state["at"].alias("start"), end.alias("end"), part.alias("value"))
        spans = F.when(state["inside"] & wanted(part), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"), spans.alias("spans"))

    return F.aggregate(F.split(marked, MARK), state, step, lambda state: state["spans"])


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern is personal data."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(ADDRESS)
    if kind == "card":
        return F.when(F.char_length(digits).between(14, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.char_length(digits).between(10, 15)
    return F.lit(True)


def data_of_kind(text: Column, kind: str) -> Column:
    """Valid spans of one kind as an array of (start, kind, end, value); ``kind`` is a place in KINDS."""
    valid = F.filter(matches(text, PATTERNS[kind]), lambda span: is_valid(kind, span["value"]))
    number = F.lit(KINDS.index(kind)).alias("kind")
    return F.transform(valid, lambda s: F.struct(s["start"].alias("start"), number, s["end"].alias("end"), s["value"].alias("value")))


def personal_data(text: Column) -> Column:
    """Valid spans of all kinds, in order."""
    return F.array_sort(F.concat(*[data_of_kind(text, kind) for kind in PATTERNS]))


def words_outside(text: Column, spans: Column) -> Column:
    """The distinct words, in lower case, that touch no span."""
    clean = F.translate(text, MARK, "�")
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state: Column, span: Column) -> Column:
        kept = F.substring(clean, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], kept, F.lit(MARK)).alias("out"))

    rest = F.aggregate(spans, state, cut, lambda state: F.concat(state["out"], F.substring(clean, state["at"] + 1, F.char_length(clean))))
    whole = F.lit(f"(?<!{MARK}){WORD}(?!{MARK})")
    words = F.regexp_extract_all(F.when(F.size(spans) > 0, rest).otherwise(clean), whole, F.lit(0))
    return F.array_distinct(F.transform(words, F.lower))


def if_few(rows: DataFrame, most: int) -> DataFrame:
    """The rows stored, and broadcast in joins if there are at most so many."""
    stored = cut_lineage(rows)
    return F.broadcast(stored) if stored.count() <= most else stored


def disclosing_terms(found: DataFrame) -> DataFrame:
    """The distinct words ``term`` that give an entity away, from ``row, spans, words`` of all documents.

    With n documents, of which e hold the entity, t the term and b both, the
    term's information on the entity is log(n b / (e t)) and the entity's own
    is log(n / e). Entities that the same documents hold are counted as one,
    so a text with many entities costs no more than its words.
    """
    values = F.explode(F.array_distinct(F.transform("spans", lambda s: s["value"]))).alias("entity")
    held = found.where(F.size("spans") > 0).select("row", values)
    entities = held.groupBy("entity").agg(F.count("*").alias("entity_docs"), F.bit_xor(F.xxhash64("row")).alias("holders"))
    holders = held.join(entities, "entity").select("row", "holders", "entity_docs").distinct()
    pairs = (
        found.select("row", "words")
        .join(if_few(holders, BROADCAST_DOCUMENTS), "row")
        .select("holders", "entity_docs", F.explode("words").alias("term"))
        .groupBy("holders", "entity_docs", "term")
        .agg(F.count("*").alias("both"))
    )
    uses = found.select(F.explode("words").alias("term")).groupBy("term").agg(F.count("*").alias("term_docs"))
    total = found.count()
    information = F.log(total * F.col("both") / (F.col("entity_docs") * F.col("term_docs")))
    return (
        pairs.join(uses, "term")
        .where(information >= DISCLOSURE * F.log(total / F.col("entity_docs")))
        .where(F.col("entity_docs") < total)
        .select("term")
        .distinct()
    )


def places_of(terms: Column, text: Column, spans: Column) -> Column:
    """Where the terms stand in the text and touch no span, as an array of (start, kind, end)."""
    words = matches(text, WORD, lambda value: F.array_contains(terms, F.lower(value)))
    apart = F.filter(words, lambda word: ~F.exists(spans, lambda s: (s["start"] < word["end"]) & (word["start"] < s["end"])))
    return F.transform(apart, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(TERM)).alias("kind"), s["end"].alias("end")))


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data and disclosing words of every document.

    Returns one row per input row: the id, ``base`` (personal data) and
    ``spans`` (the same and disclosing words), arrays of (start, kind, end)
    in order. A null text counts as empty; rows without an id are searched
    like all others; repeated rows count as documents of their own. Other
    columns take no part.
    """
    found = cut_lineage(
        docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .withColumn("spans", personal_data(F.col("text")))
        .select("doc_id", F.monotonically_increasing_id().alias("row"), "text", "spans", words_outside(F.col("text"), F.col("spans")).alias("words")),
        compression="zstd",
    )
    risky = if_few(disclosing_terms(found), BROADCAST_TERMS)
    added = found.select("row", F.explode("words").alias("term")).join(risky, "term").groupBy("row").agg(F.collect_list("term").alias("terms"))
    base = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    marked = F.array_sort(F.concat(base, places_of(F.col("terms"), F.col("text"), F.col("spans"))))
    everything = F.when(F.col("terms").isNull(), base).otherwise(marked)
    return found.join(if_few(added, BROADCAST_DOCUMENTS), "row", "left").select(F.col("doc_id").alias(id_col), base.alias("base"), everything.alias("spans"))


def sanitise(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first counts."""
    names = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def replace(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        out = F.concat(state["out"], kept, F.element_at(names, span["kind"] + 1))
        new = F.struct(span["end"].alias("at"), out.alias("out"))
        return F.when(span["start"] >= state["at"], new).otherwise(state)

    return F.aggregate(
        spans, state, replace, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.char_length(text)))
    )


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def span_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts by kind, a digest of the personal data's places, and all spans as text."""
    def count(kind: str) -> Column:
        number = KINDS.index(kind)
        return F.size(F.filter("base", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in PATTERNS]
    return found.select(id_col, *counts, F.sha2(F.encode(listed(F.col("base")), "UTF-8"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
