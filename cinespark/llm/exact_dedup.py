"""Exact deduplication by lookup in a minimal perfect hash index of known digests.

The index holds the SHA-256 digest of every distinct text seen so far. They are
dealt into small segments by their leading bits. In each segment a minimal
perfect hash (hash and displace) gives every digest a slot of its own; the slot
keeps the whole digest and the winner's id. A document finds its segment by a
join, computes its slot and compares the full digest there. Members are repeats
of the winner; all others are new and form groups of their own. Stored, the
index tells which texts of a later batch are known.

Only digests and ids are shuffled, never texts. Copies are counted before the
shuffle, and a digest that a third of all documents share only makes one join
key hot, which adaptive execution splits.
"""

from __future__ import annotations

import itertools

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinespark.plans.storage import cut_lineage

#: Digests in a segment of the index, on average.
SEGMENT_DIGESTS = 64

#: A prime near 2**32; multiples of a digest's words are taken modulo it.
PRIME = 4_294_967_291


def text_digest(text_col: str = "text") -> Column:
    """SHA-256 of the text in UTF-8, as lowercase hex; a null text counts as empty."""
    return F.sha2(F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8"), 256)


def _word(digest: Column, number: int) -> Column:
    """The digest's 32-bit word of that number."""
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def displace(words: list[list[int]]) -> tuple[int, list[int], list[int]]:
    """Find a minimal perfect hash of distinct keys, each given as 32-bit words 1 to 3.

    Returns the salt, the displacement of each bucket, and each key's slot.
    """
    n = len(words)
    buckets = (n + 3) // 4
    for salt in itertools.count():
        members: list[list[tuple[int, int, int]]] = [[] for _ in range(buckets)]
        for key, (a, b, c) in enumerate(words):
            members[a % buckets].append((key, b * (salt + 1) % PRIME % n, c * (salt + 1) % PRIME % n))
        shifts, slots, taken = [0] * buckets, [-1] * n, [False] * n
        for bucket in sorted(range(buckets), key=lambda i: -len(members[i])):
            for shift in range(n * n):
                places = [(f + shift // n * g + shift) % n for _, f, g in members[bucket]]
                if len(set(places)) == len(places) and not any(taken[p] for p in places):
                    break
            else:
                break
            shifts[bucket] = shift
            for (key, _, _), place in zip(members[bucket], places, strict=True):
                slots[key], taken[place] = place, True
        else:
            return salt, shifts, slots


def _groups(digests: DataFrame, id_col: str) -> DataFrame:
    """``text_sha256, keep_id, group_size, winner_rows`` of every distinct digest."""
    return (
        digests.groupBy("text_sha256", id_col)
        .agg(F.count("*").alias("rows"))
        .groupBy("text_sha256")
        .agg(F.sum("rows").alias("group_size"), F.max(F.struct(id_col, "rows")).alias("winner"))
        .select(
            "text_sha256", F.col(f"winner.{id_col}").alias("keep_id"), "group_size", F.col("winner.rows").alias("winner_rows")
        )
    )


def _index_of(groups: DataFrame) -> DataFrame:
    """Deal the groups into segments and give each its slot there."""
    groups = cut_lineage(groups)
    id_type = groups.schema["keep_id"].dataType.simpleString()
    segments = -(-groups.count() // SEGMENT_DIGESTS) or 1
    # Placing digests is work for the processor; by their few bytes alone they would end up in one task.
    tasks = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("text_sha256")
        words = [[int(d[i : i + 8], 16) for i in (8, 16, 24)] for d in rows["text_sha256"]]
        salt, shifts, slots = displace(words)
        placed = sorted(zip(slots, rows.itertuples(index=False), strict=True), key=lambda pair: pair[0])
        entries = [
            {
                "digest": r.text_sha256,
                "keep_id": None if pd.isna(r.keep_id) else r.keep_id,
                "group_size": r.group_size,
                "winner_rows": r.winner_rows,
            }
            for _, r in placed
        ]
        return pd.DataFrame(
            {"segment": [rows["segment"].iloc[0]], "segments": [segments], "salt": [salt], "shifts": [shifts], "slots": [entries]}
        )

    slot = f"struct<digest:string,keep_id:{id_type},group_size:bigint,winner_rows:bigint>"
    return (
        groups.withColumn("segment", _word(F.col("text_sha256"), 0) % segments)
        .repartition(tasks, "segment")
        .groupBy("segment")
        .applyInPandas(
            build, f"segment bigint, segments bigint, salt bigint, shifts array<bigint>, slots array<{slot}>"
        )
    )


def build_index(digests: DataFrame, id_col: str = "doc_id", least_rows: int = 1) -> DataFrame:
    """The index of all distinct digests that at least ``least_rows`` rows have.

    ``digests`` has the id column and ``text_sha256``. One row per segment:
    ``segment``, ``segments`` (their number), ``salt``, ``shifts`` and
    ``slots``, an array of (digest, keep_id, group_size, winner_rows). The
    winner is the largest id; ``winner_rows`` counts the rows that carry it.
    """
    return _index_of(_groups(digests, id_col).where(F.col("group_size") >= least_rows))


def extend_index(index: DataFrame, digests: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The index after a further batch: new digests are added, known ones keep their winner.

    ``group_size`` then counts the rows of all batches.
    """
    known = index.select(F.inline("slots")).select(F.col("digest").alias("text_sha256"), F.struct("*").alias("known"))
    fresh = _groups(digests, id_col).select("text_sha256", F.struct("*").alias("fresh"))
    first = F.coalesce("known.group_size", F.lit(0)) > 0
    return _index_of(
        known.join(fresh, "text_sha256", "full").select(
            "text_sha256",
            F.when(first, F.col("known.keep_id")).otherwise(F.col("fresh.keep_id")).alias("keep_id"),
            (F.coalesce("known.group_size", F.lit(0)) + F.coalesce("fresh.group_size", F.lit(0))).alias("group_size"),
            F.coalesce("known.winner_rows", "fresh.winner_rows").alias("winner_rows"),
        )
    )


def look_up(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``member``, the index entry of each row's ``text_sha256`` (null for nonmembers)."""
    index = cut_lineage(index)
    first = index.select("segments").first()
    segments = first["segments"] if first else 1
    digest = F.col("text_sha256")
    a, b, c = (_word(digest, i) for i in (1, 2, 3))
    n, factor = F.size("slots"), F.col("salt") + 1
    shift = F.element_at("shifts", (a % F.size("shifts") + 1).cast("int"))
    place = (b * factor % PRIME % n + F.floor(shift / n) * (c * factor % PRIME % n) + shift) % n
    entry = F.element_at("slots", (place + 1).cast("int"))
    keyed = rows.withColumn("segment", _word(digest, 0) % segments)
    return (
        keyed.join(index.drop("segments"), "segment", "left")
        .withColumn("_entry", F.when(F.col("slots").isNotNull(), entry))
        .select(*rows.columns, F.when(F.col("_entry.digest") == digest, F.col("_entry")).alias("member"))
    )


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", index: DataFrame | None = None
) -> DataFrame:
    """Group documents of identical text; the largest id of each group stays.

    Returns one row per input row: the id, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``. A null text equals an empty one. A null id
    is smaller than any other. Rows that repeat the id that stays are all
    marked as kept; ``distinct_documents`` keeps one of them. Other columns
    take no part, whatever their names.

    ``index`` holds the texts of earlier batches. A document found there
    repeats the one kept then, whatever its id, and has the ``group_size``
    counted then; the others are grouped among themselves.
    """
    digests = docs.select(F.col(id_col).alias("doc_id"), text_digest(text_col).alias("text_sha256"))
    if index is None:
        found = look_up(digests, build_index(digests))
    else:
        seen = cut_lineage(look_up(digests, index))
        new = seen.where("member is null").drop("member")
        found = seen.where("member is not null").unionByName(look_up(new, build_index(new)))
    return found.select(
        F.col("doc_id").alias(id_col),
        F.col("member.keep_id").alias("keep_id"),
        F.col("member.group_size").alias("group_size"),
        F.col("member.keep_id").eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, with one row for each distinct text."""
    row = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(id_col).alias("_id"),
        text_digest(text_col).alias("text_sha256"),
    )
    # Texts that occur once stay anyway, and the small index that is left need not move the texts.
    index = build_index(row.select(F.col("_id").alias("doc_id"), "text_sha256"), least_rows=2)
    found = look_up(row, index)
    stays = found.where(F.col("member").isNull() | F.col("member.keep_id").eqNullSafe(F.col("_id")))
    single = F.coalesce("member.winner_rows", F.lit(1)) == 1
    again = stays.where(~single).groupBy("text_sha256").agg(F.first("row").alias("row"))
    return stays.where(single).select("row").unionByName(again.select("row")).select("row.*")
