"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

A document is a weighted set of five-word shingles. Each shingle sends
arrivals of a Poisson process, at a rate of its weight, to random registers,
and every register keeps the shingle that arrives first. Two registers agree
with the probability Jaccard similarity of the documents. The process of a
document ends as soon as no later arrival can win a register.

Documents that share a band of registers are candidates. Each is compared
first with the two most central ones of the band's bucket, those that share
most bands with others. Pairs that are verified on their shingles are joined
into classes, which settles most buckets. Where a bucket still holds several
classes, all pairs between them are screened by their signatures. Classes
that may be alike form families, and within a family every screened pair is
verified, unless its classes have been joined meanwhile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinespark.llm.shingles import mix, run_hashes, word_hashes
from cinespark.plans.storage import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8

#: Bands of a signature and registers in a band. A pair of similarity 0.8
#: shares a band with probability 0.99997.
BANDS = 20
BAND_REGISTERS = 4

#: Registers in which two documents agree at least to be verified. A pair of
#: similarity 0.8 agrees in fewer with probability 0.0000001.
AGREEING = 44

#: Documents whose signatures are made at once.
SIGNED_TOGETHER = 200

#: Ids that are broadcast at most (16 MB); larger sets are joined by a shuffle.
BROADCAST_IDS = 2_000_000

#: Documents compared with one central document, or with each other, in one task.
GROUP_DOCUMENTS = 500


def shingles_of(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of hashed words, rising, and how often each occurs.

    Fewer than five words are one shingle together, and so are none.
    """
    runs = run_hashes(words, SHINGLE_WORDS)
    if not len(runs):
        runs = run_hashes(np.append(words, np.uint64(len(words))), len(words) + 1)
    return np.unique(runs, return_counts=True)


def content_key(words: np.ndarray) -> str:
    """Identifies a sequence of hashed words."""
    placed = mix(words + np.arange(len(words), dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    return f"{len(words)}:{int(placed.sum()):x}:{int(np.bitwise_xor.reduce(placed)):x}"


def signatures(sets: list[tuple[np.ndarray, np.ndarray]], registers: int = BANDS * BAND_REGISTERS) -> np.ndarray:
    """The element that reaches each register first, one row per weighted set.

    Arrivals are followed up to a time by which all registers of a set are
    very likely reached. Sets with an open register are done again with a
    later time. All sets are worked on at once.
    """
    winners = np.zeros((len(sets), registers), np.uint64)
    todo, patience = np.arange(len(sets)), 3.0
    while len(todo):
        sizes = [len(sets[i][0]) for i in todo]
        totals = np.array([sets[i][1].sum() for i in todo])
        owner = np.repeat(np.arange(len(todo)), sizes)
        element = np.concatenate([sets[i][0] for i in todo])
        gap = 1.0 / np.concatenate([sets[i][1] for i in todo])
        horizon = (registers * (np.log(registers) + patience) / totals)[owner]
        state, time, found = element, np.zeros(len(element)), []
        while len(element):
            state = mix(state + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((state >> np.uint64(12)) + np.uint64(1)) * 2.0**-52) * gap
            going = np.flatnonzero(time < horizon)
            state, time, element, gap, horizon, owner = (x[going] for x in (state, time, element, gap, horizon, owner))
            place = ((state & np.uint64(0xFFF)) * np.uint64(registers) >> np.uint64(12)).astype(np.intp)
            found.append((owner * registers + place, time, element))
        place, time, element = (np.concatenate(column) for column in zip(*found, strict=True))
        earliest = np.full(len(todo) * registers, np.inf)
        np.minimum.at(earliest, place, time)
        first = time == earliest[place]
        winner = np.zeros(len(earliest), np.uint64)
        winner[place[first]] = element[first]
        winners[todo] = winner.reshape(-1, registers)
        todo = todo[np.isinf(earliest).reshape(-1, registers).any(axis=1)]
        patience *= 2
    return winners


def band_hashes(winners: np.ndarray) -> np.ndarray:
    """One hash per band, one row per signature."""
    rows = winners.reshape(len(winners), -1, BAND_REGISTERS)
    total = np.broadcast_to(np.arange(1, rows.shape[1] + 1, dtype=np.uint64), rows.shape[:2])
    for i in range(BAND_REGISTERS):
        total = mix(total + rows[:, :, i])
    return total.view(np.int64)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Probability Jaccard similarity of two weighted sets.

    The sum over common elements i of 1 / sum over all j of
    max(a_j / a_i, b_j / b_i). For equal weights it is the plain Jaccard
    similarity. With the common elements ordered by a_j / b_j, the inner sums
    are prefix sums.
    """
    common, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(common):
        return 0.0
    wa, wb = a[1][in_a].astype(float), b[1][in_b].astype(float)
    order = np.argsort(wa / wb, kind="stable")
    wa, wb = wa[order], wb[order]
    only_a, only_b = a[1].sum() - wa.sum(), b[1].sum() - wb.sum()
    from_a = only_a + np.cumsum(wa[::-1])[::-1]
    from_b = only_b + np.cumsum(wb) - wb
    return float((1 / (from_a / wa + from_b / wb)).sum())


def bands(docs: DataFrame) -> DataFrame:
    """``doc_id, content, bands, signature`` of ``doc_id, text``.

    ``content`` identifies the sequence of words; ``signature`` has the last
    byte of each register.
    """

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for start in range(0, len(whole), SIGNED_TOGETHER):
                batch = whole.iloc[start : start + SIGNED_TOGETHER]
                hashed = [word_hashes(text) for text in batch["text"]]
                winners = signatures([shingles_of(words) for words in hashed])
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"],
                        "content": [content_key(words) for words in hashed],
                        "bands": list(band_hashes(winners)),
                        "signature": [row.tobytes() for row in winners.astype(np.uint8)],
                    }
                )

    return docs.mapInPandas(sign, "doc_id long, content string, bands array<long>, signature binary")


def buckets(signed: DataFrame) -> DataFrame:
    """``band, doc_id, size`` of the bands that several documents share, from ``doc_id, bands``."""
    members = signed.select("doc_id", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    return members.join(sizes, "band")


def candidates(shared: DataFrame) -> DataFrame:
    """Pairs ``center, doc_id``: each document with the two most central ones in each of its buckets.

    Buckets are summed before the shuffle, so one that holds a third of all
    documents costs one row per task.
    """
    central = shared.groupBy("doc_id").agg(F.sum("size").alias("links"))
    ranked = shared.join(central, "doc_id").select("band", "doc_id", F.struct("links", (-F.col("doc_id")).alias("id")).alias("rank"))
    first = ranked.groupBy("band").agg(F.max("rank").alias("first"))
    second = (
        ranked.join(first, "band").where(F.col("rank") < F.col("first")).groupBy("band").agg(F.max("rank").alias("second"))
    )
    centers = first.join(second, "band").select("band", F.explode(F.array("first", "second")).alias("center"))
    return (
        shared.join(centers.select("band", (-F.col("center.id")).alias("center")), "band")
        .where("doc_id != center")
        .select(F.least("center", "doc_id").alias("low"), F.greatest("center", "doc_id").alias("high"), "center")
        .groupBy("low", "high")
        .agg(F.min("center").alias("center"))
        .select("center", (F.col("low") + F.col("high") - F.col("center")).alias("doc_id"))
    )


def for_join(ids: DataFrame) -> DataFrame:
    """Ids to pick documents by: stored, counted, and broadcast if few, so that texts stay where they are."""
    stored = cut_lineage(ids)
    return F.broadcast(stored) if stored.count() <= BROADCAST_IDS else stored


def verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``center, doc_id`` whose similarity reaches ``SIMILARITY``.

    Documents are grouped with their center. Large groups are split and the
    center's text goes to every part; a task reads the center first and then
    streams the others past it.
    """
    parts = pairs.groupBy("center").agg(F.ceil(F.count("*") / GROUP_DOCUMENTS).alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), "parts")
    wanted = (
        pairs.join(parts, "center")
        .select("center", "doc_id", part.alias("part"))
        .unionByName(parts.select("center", F.col("center").alias("doc_id"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))
    )
    others_last = F.col("doc_id") != F.col("center")
    groups = (
        wanted.join(texts, "doc_id")
        .withColumn("other", others_last)
        .repartition("center", "part")
        .sortWithinPartitions("center", "part", "other")
        .select("center", "doc_id", "other", "text")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        center = None
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                if not row.other:
                    center = shingles_of(word_hashes(row.text))
                elif similarity(center, shingles_of(word_hashes(row.text))) >= SIMILARITY:
                    found.append((row.center, row.doc_id))
            yield pd.DataFrame(found, columns=["center", "doc_id"])

    return groups.mapInPandas(compare, "center long, doc_id long")


def classes(pairs: DataFrame) -> DataFrame:
    """``doc_id, class_id`` of all documents in pairs: the smallest id they are connected to.

    In each round every document takes the smallest label around it and then
    that label's own label, so long chains shorten quickly.
    """
    links = cut_lineage(
        pairs.select(F.col("center").alias("a"), F.col("doc_id").alias("b"))
        .unionByName(pairs.select(F.col("doc_id").alias("a"), F.col("center").alias("b")))
        .distinct()
    )
    labels = cut_lineage(links.groupBy(F.col("a").alias("doc_id")).agg(F.least("doc_id", F.min("b")).alias("class_id")))
    while True:
        around = links.join(labels, links["b"] == labels["doc_id"]).groupBy("a").agg(F.min("class_id").alias("around"))
        jump = labels.select(F.col("doc_id").alias("_at"), F.col("class_id").alias("jump"))
        moved = cut_lineage(
            labels.join(around, labels["doc_id"] == around["a"])
            .withColumn("to", F.least("class_id", "around"))
            .join(jump, F.col("to") == F.col("_at"))
            .select("doc_id", F.least("to", "jump").alias("class_id"), (F.least("to", "jump") < F.col("class_id")).alias("moved"))
        )
        labels = moved.select("doc_id", "class_id")
        if moved.where("moved").isEmpty():
            return labels


def links_between(members: DataFrame, contents: DataFrame) -> DataFrame:
    """Pairs ``center, doc_id`` of classes that have members alike in the same group.

    ``members`` has ``key``, the group, ``doc_id`` and ``class_id``.
    ``contents`` has ``doc_id``, ``signature`` and perhaps ``text``; without
    texts, documents are alike if their signatures may belong to a pair that
    reaches ``SIMILARITY``. Members outside a group's largest class are
    compared with all members. Both sides are split, so that large groups
    spread over tasks. Links that follow from others are left out.
    """
    counts = members.groupBy("key", "class_id").agg(F.count("*").alias("count"))
    largest = F.max(F.struct("count", "class_id"))
    groups = counts.groupBy("key").agg(F.sum("count").alias("size"), largest.alias("largest")).where("size > largest.count")
    placed = cut_lineage(
        members.join(groups, "key")
        .withColumn("parts", F.ceil((F.col("size") - F.col("largest.count")) / GROUP_DOCUMENTS))
        .withColumn("chunks", F.ceil(F.col("size") / GROUP_DOCUMENTS))
    )
    place = F.xxhash64("doc_id")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    columns = ["key", "doc_id", "class_id"]
    centers = placed.where("class_id != largest.class_id").select(
        *columns, F.pmod(place, "parts").alias("part"), every("chunks").alias("chunk"), F.lit(False).alias("other")
    )
    others = placed.select(*columns, every("parts").alias("part"), F.pmod(place, "chunks").alias("chunk"), F.lit(True).alias("other"))
    blocks = (
        centers.unionByName(others)
        .join(contents, "doc_id")
        .repartition("key", "part", "chunk")
        .sortWithinPartitions("key", "part", "chunk", "other")
    )
    verified = "text" in contents.columns

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, ids, signed, sets, joined = None, [], [], [], {}

        def joined_class(class_id: int) -> int:
            while class_id in joined:
                class_id = joined[class_id]
            return class_id

        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                if block != (row.key, row.part, row.chunk):
                    block, ids, signed, sets, joined = (row.key, row.part, row.chunk), [], [], [], {}
                signature = np.frombuffer(row.signature, np.uint8)
                if not row.other:
                    ids.append(row.class_id)
                    signed.append(signature)
                    sets.append(shingles_of(word_hashes(row.text)) if verified else None)
                    continue
                if not ids:
                    continue
                if isinstance(signed, list):
                    signed = np.stack(signed)
                shingles = None
                for i in np.flatnonzero(np.count_nonzero(signed == signature, axis=1) >= AGREEING):
                    a, b = joined_class(ids[i]), joined_class(row.class_id)
                    if a == b:
                        continue
                    if verified:
                        shingles = shingles or shingles_of(word_hashes(row.text))
                        if similarity(sets[i], shingles) < SIMILARITY:
                            continue
                    joined[a] = b
                    found.append((a, b))
            yield pd.DataFrame(found, columns=["center", "doc_id"])

    return blocks.mapInPandas(compare, "center long, doc_id long")


def joined_classes(shared: DataFrame, settled: DataFrame, contents: DataFrame) -> DataFrame:
    """``doc_id, class_id`` of all documents in shared buckets, after comparing what the centers left apart.

    ``settled`` has the classes found so far. In buckets of up to three
    documents the two centers have met everybody.
    """
    labelled = cut_lineage(
        shared.select("doc_id").distinct().join(settled, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    )
    open_buckets = shared.where("size > 3").select("doc_id", F.col("band").alias("key")).join(labelled, "doc_id")
    families = classes(cut_lineage(links_between(open_buckets, contents.select("doc_id", "signature"))))
    families = families.select(F.col("class_id").alias("key"), F.col("doc_id").alias("class_id"))
    joined = classes(cut_lineage(links_between(labelled.join(families, "class_id"), contents)))
    joined = joined.select(F.col("doc_id").alias("class_id"), F.col("class_id").alias("joined"))
    return labelled.join(joined, "class_id", "left").select("doc_id", F.coalesce("joined", "class_id").alias("class_id"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of near-duplicates of every document.

    Returns one row per input row: the id and ``class_id``, the smallest id of
    its class, which is its own where nothing resembles it. Texts of equal
    words are one class; null and empty texts are alike. Rows without an id
    get a null class. Other columns take no part.
    """
    named = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    known = named.where(F.col("doc_id").isNotNull())
    signed = cut_lineage(bands(known))
    contents = signed.groupBy("content").agg(F.min("doc_id").alias("first_id"))
    firsts = signed.join(contents, (signed["content"] == contents["content"]) & (signed["doc_id"] == contents["first_id"]))
    firsts = firsts.select("doc_id", "bands", "signature").dropDuplicates(["doc_id"])
    shared = cut_lineage(buckets(firsts))
    pairs = cut_lineage(candidates(shared))
    involved = pairs.select("doc_id").unionByName(pairs.select(F.col("center").alias("doc_id"))).distinct()
    texts = known.join(for_join(involved), "doc_id").dropDuplicates(["doc_id"])
    texts = cut_lineage(texts.join(firsts.select("doc_id", "signature"), "doc_id"))
    settled = classes(cut_lineage(verify(pairs, texts.select("doc_id", "text"))))
    found = joined_classes(shared, settled, texts).withColumnRenamed("doc_id", "first_id")
    return (
        signed.select("doc_id", "content")
        .join(contents, "content")
        .join(found, "first_id", "left")
        .select(F.col("doc_id").alias(id_col), F.coalesce("class_id", "first_id").alias("class_id"))
        .unionByName(named.where(F.col("doc_id").isNull()).select(F.col("doc_id").alias(id_col), F.lit(None).cast("long").alias("class_id")))
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, with one document of each class: the smallest id."""
    dropped = near_duplicates(docs, id_col, text_col).where(F.col(id_col) != F.col("class_id")).select(F.col(id_col).alias("_dropped"))
    dropped = for_join(dropped)
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")
