"""Remove passages that an earlier document already holds.

A window is 13 consecutive words. Of equal windows the one in the document of
smallest id stays; the words of all others are removed. Every window has a
first holder, so a document only needs to know which of its windows it holds
first: all its other windows are repeats.

Most windows occur once, and shuffling all of them would cost more than the
texts. So each window is first represented by an anchor, the smallest hash
among its six-word runs; equal windows have equal anchors, and neighbouring
windows mostly share one. Anchors that only one document has rule their
windows out. The others are noted in a bit table of fixed size, which is
broadcast. It may let a window through needlessly, never hold one back, so
results do not depend on its size.

Windows and anchors are aggregated before they are shuffled; a passage that a
third of all documents hold costs one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinespark.llm.shingles import run_hashes, word_hashes

WINDOW_WORDS = 13
ANCHOR_WORDS = 6

#: Bits of the broadcast table (16 MB), and 64-bit words in each block of it
#: that tasks put together.
TABLE_BITS = 1 << 27
BLOCK_WORDS = 1 << 12


def window_anchors(words: np.ndarray) -> np.ndarray:
    """The anchor of each window of hashed words."""
    runs = run_hashes(words, ANCHOR_WORDS)
    count = max(0, len(words) - WINDOW_WORDS + 1)
    anchors = runs[:count].copy()
    for shift in range(1, WINDOW_WORDS - ANCHOR_WORDS + 1):
        np.minimum(anchors, runs[shift : shift + count], out=anchors)
    return anchors


def _exploded(docs: DataFrame, hashes_of: Callable[[str], np.ndarray]) -> DataFrame:
    """``doc_id, hash`` for the distinct hashes of every text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(hashes_of(text)).view(np.int64) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "hashes": found})

    return docs.mapInPandas(run, "doc_id long, hashes array<long>").select("doc_id", F.explode("hashes").alias("hash"))


def shared_anchors(docs: DataFrame) -> np.ndarray:
    """The bit table of anchors that several documents have, as 64-bit words."""
    anchors = _exploded(docs, lambda text: window_anchors(word_hashes(text)))
    place = F.pmod("hash", F.lit(TABLE_BITS))

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        words = np.zeros(BLOCK_WORDS, np.int64)
        words[rows["word"].to_numpy() % BLOCK_WORDS] = rows["bits"].to_numpy(np.int64)
        return pd.DataFrame({"block": [rows["word"].iloc[0] // BLOCK_WORDS], "words": [words.tobytes()]})

    blocks = (
        anchors.groupBy("hash")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last")
        .groupBy(F.shiftright(place, 6).alias("word"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(hash, {TABLE_BITS}) & 63 as int))")).alias("bits"))
        .groupBy(F.floor(F.col("word") / BLOCK_WORDS))
        .applyInPandas(block, "block long, words binary")
    )
    table = np.zeros((TABLE_BITS // 64 // BLOCK_WORDS, BLOCK_WORDS), np.uint64)
    for row in blocks.toLocalIterator():
        table[row["block"]] = np.frombuffer(row["words"], np.uint64)
    return table.ravel()


def suspects(words: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Places of the windows whose anchor is in the table."""
    place = window_anchors(words) & np.uint64(TABLE_BITS - 1)
    return np.flatnonzero(table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the words of windows that a document of smaller id holds.

    Returns one row per input row: the id, ``n_words``, ``n_removed`` and
    ``kept``, the remaining words joined by single spaces. Windows are judged
    on the texts as they come in. A null text has no words. Rows without an
    id are left whole and do not make others repeats; rows that share an id
    do not count as repeats of each other. Other columns take no part.
    """
    named = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    known = named.where(F.col("doc_id").isNotNull())
    shared = docs.sparkSession.sparkContext.broadcast(shared_anchors(known))

    def doubtful(text: str) -> np.ndarray:
        words = word_hashes(text)
        return run_hashes(words, WINDOW_WORDS)[suspects(words, shared.value)]

    first = (
        _exploded(known, doubtful)
        .groupBy("hash")
        .agg(F.min("doc_id").alias("holder"))
        .groupBy("holder")
        .agg(F.collect_list("hash").alias("first"))
    )

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                words, removed = row.text.encode("utf-8", "replace").split(), 0
                count = len(words)
                if not pd.isna(row.doc_id):
                    hashed = word_hashes(row.text)
                    places = suspects(hashed, shared.value)
                    if len(places):
                        own = np.array([] if row.first is None else row.first, np.int64).view(np.uint64)
                        repeats = places[~np.isin(run_hashes(hashed, WINDOW_WORDS)[places], own)]
                        covered = np.zeros(count + 1, np.int64)
                        np.add.at(covered, repeats, 1)
                        np.add.at(covered, repeats + WINDOW_WORDS, -1)
                        stays = np.cumsum(covered[:-1]) == 0
                        removed = count - int(stays.sum())
                        words = compress(words, stays.tolist())
                rows.append((row.doc_id, count, removed, b" ".join(words).decode("utf-8")))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept"])

    return (
        named.join(first, named["doc_id"] == first["holder"], "left")
        .select("doc_id", "text", "first")
        .mapInPandas(remove, "doc_id long, n_words long, n_removed long, kept string")
        .withColumnRenamed("doc_id", id_col)
    )


def kept_digests(cleaned: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Word counts and a SHA-256 digest of the kept text."""
    return cleaned.select(id_col, "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
