"""Quality rules that judge a document by its lines.

Simple counts reject texts that are too short or repeat themselves. The others
are read line by line: a linear-chain conditional random field marks each line
as content or boilerplate. It scores a line by its characters and words, and
also how well two marks follow each other, so an odd line among good ones is
seen in context; Viterbi decoding finds the best marks of all lines together.
A document is kept if most of its words stand in content lines.

Only documents have labels, so the lines of a sampled document all learn from
its label. Fitting needs a bounded sample; marking is one map over all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinespark.llm.labels import SAMPLE_DOCUMENTS, training_sample

#: Lines of a sampled document that the field is fitted on at most, a stretch from a random place.
SAMPLE_LINES = 64

#: Steps, rate and weight decay of fitting.
STEPS = 200
RATE = 0.05
DECAY = 1e-3

#: A document with fewer words, or a larger share of repeated ones (in percent), fails.
LEAST_WORDS = 10
MOST_REPEATED = 20
REPEAT_WINDOW = 5

#: Share of words in content lines from which on a document is kept.
LEAST_CONTENT = 0.5

SYMBOLS = re.compile(r"[#*$%&|<>]")

#: Kinds of bytes: letters (also all that is not ASCII), capitals, digits, usual marks, other signs.
KINDS = np.full(256, 4, np.uint8)
KINDS[128:] = 0
KINDS[list(b"abcdefghijklmnopqrstuvwxyz")] = 0
KINDS[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = 1
KINDS[list(b"0123456789")] = 2
KINDS[list(b".,;:'\"-()?")] = 3
FEATURES = 9


def line_features(words: list[bytes], again: bool) -> list[float]:
    """A line's kinds of characters, mean word length, repeated words, and whether it stood before."""
    data = np.frombuffer(b"".join(words), np.uint8)
    shares = np.bincount(KINDS[data], minlength=5) / len(data)
    distinct = len(set(words)) / len(words)
    return [*shares, min(len(data) / len(words), 40) / 10, distinct, min(len(words), 50) / 50, float(again)]


def repeated_words(codes: np.ndarray) -> int:
    """Words in windows of five that occur twice or more; ``codes`` numbers the words."""
    count = len(codes) - REPEAT_WINDOW + 1
    if count < 2:
        return 0
    windows = codes[:count]
    for shift in range(1, REPEAT_WINDOW):
        windows = pd.factorize(windows * len(codes) + codes[shift : shift + count])[0]
    repeated = np.flatnonzero(np.bincount(windows)[windows] > 1)
    covered = np.zeros(len(codes) + 1, np.int64)
    np.add.at(covered, repeated, 1)
    np.add.at(covered, repeated + REPEAT_WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(covered)))


def read_text(text: str) -> dict:
    """Counts of a text, and the place, number of words and features of each line that has words."""
    seen, codes, places, sizes, features, order, repeats = set(), {}, [], [], [], [], 0
    for place, line in enumerate(text.encode("utf-8", "replace").split(b"\n")):
        words = line.split()
        if words:
            again = line in seen
            seen.add(line)
            repeats += again
            places.append(place)
            sizes.append(len(words))
            features.append(line_features(words, again))
            order += [codes.setdefault(word, len(codes)) for word in words]
    return {
        "n_words": len(order),
        "word_chars": len(text) - sum(map(text.count, " \t\n\v\f\r")),
        "n_symbols": len(SYMBOLS.findall(text)),
        "n_dup_lines": repeats,
        "n_repeat_words": repeated_words(np.array(order, np.int64)),
        "places": places,
        "sizes": sizes,
        "features": np.array(features).reshape(-1, FEATURES),
    }


def _shares(x: np.ndarray) -> np.ndarray:
    return x / x.sum(-1, keepdims=True)


def expected(unary: np.ndarray, pairs: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances of each mark and counts of neighbouring marks, by the forward-backward algorithm.

    ``unary`` holds scores by line, document and mark, the longest documents
    first; results beyond a document's length mean nothing.
    """
    own, follow = np.exp(unary - unary.max(-1, keepdims=True)), np.exp(pairs)
    forward, backward = np.ones_like(own), np.ones_like(own)
    forward[0] = _shares(own[0])
    open_documents = [int((lengths > i).sum()) for i in range(len(own))]
    both = np.zeros((2, 2))
    for i, n in list(enumerate(open_documents))[:0:-1]:
        backward[i - 1, :n] = _shares((own[i, :n] * backward[i, :n]) @ follow.T)
    for i, n in list(enumerate(open_documents))[1:]:
        before, after = forward[i - 1, :n], own[i, :n] * backward[i, :n]
        total = ((before @ follow) * after).sum(-1, keepdims=True)
        both += follow * (before.T @ (after / total))
        forward[i, :n] = _shares(before @ follow * own[i, :n])
    return _shares(forward * backward), both


def fit(chains: list[np.ndarray], labels: np.ndarray) -> dict:
    """Learn a field from the line features of labelled documents; without any, all lines are content."""
    model = {"mean": np.zeros(FEATURES), "scale": np.ones(FEATURES), "line": np.zeros((FEATURES + 1, 2)), "pairs": np.zeros((2, 2))}
    order = sorted((i for i, chain in enumerate(chains) if len(chain)), key=lambda i: -len(chains[i]))
    if not order:
        return model
    chains, labels = [chains[i] for i in order], labels[order].astype(int)
    flat, lengths = np.concatenate(chains), np.array([len(c) for c in chains])
    model["mean"], model["scale"] = flat.mean(0), flat.std(0) + 1e-3
    flat = standard(model, flat)
    document = np.repeat(np.arange(len(chains)), lengths)
    line = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    unary = np.zeros((lengths[0], len(chains), 2))
    truth = np.eye(2)[labels]
    follows = np.diag(np.bincount(labels, lengths - 1, 2))
    mean, square = {"line": 0.0, "pairs": 0.0}, {"line": 0.0, "pairs": 0.0}
    for step in range(1, STEPS + 1):
        unary[line, document] = flat @ model["line"]
        marks, both = expected(unary, model["pairs"], lengths)
        slopes = {"line": flat.T @ (marks[line, document] - truth[document]), "pairs": both - follows}
        for name, slope in slopes.items():
            slope = slope / len(flat) + DECAY * model[name]
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            square[name] = 0.99 * square[name] + 0.01 * slope**2
            move = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
            model[name] = model[name] - RATE * move
    return model


def standard(model: dict, features: np.ndarray) -> np.ndarray:
    """Features in units of their spread, and a constant."""
    scaled = np.clip((features - model["mean"]) / model["scale"], -8, 8)
    return np.hstack([scaled, np.ones((len(features), 1))])


def decode(unary: np.ndarray, pairs: np.ndarray) -> list[int]:
    """The best marks of a chain of lines (Viterbi): 1 for content, 0 for boilerplate; ties are content."""
    if not len(unary):
        return []
    (a, b), (c, d) = pairs.tolist()
    rows = unary.tolist()
    zero, one = rows[0]
    came = []
    for to_zero, to_one in rows[1:]:
        came.append((int(one + c >= zero + a), int(one + d >= zero + b)))
        zero, one = max(zero + a, one + c) + to_zero, max(zero + b, one + d) + to_one
    marks = [int(one >= zero)]
    for step in reversed(came):
        marks.append(step[marks[-1]])
    return marks[::-1]


def train(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE_DOCUMENTS) -> dict:
    """Fit on at most ``limit`` labelled documents; only features of up to 64 lines each reach the driver."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chains = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                features = read_text(text)["features"]
                start = doc_id % max(1, len(features) - SAMPLE_LINES + 1)
                chains.append(features[start : start + SAMPLE_LINES].ravel())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "chain": chains, "label": batch["label"]})

    sample = training_sample(docs, labels, "quality", limit)
    rows = sample.mapInPandas(describe, "doc_id long, chain array<double>, label double").toPandas()
    rows = rows.sort_values(["doc_id", "label"], kind="stable")
    return fit([np.asarray(c).reshape(-1, FEATURES) for c in rows["chain"]], rows["label"].to_numpy())


def judge(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, marks and a decision for every text.

    Returns one row per input row: the id, ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier one), ``n_repeat_words`` (words in five-word windows that
    occur twice or more), ``base_failed`` (fewer than 10 words, or over 20 %
    of them repeated), ``boilerplate`` (places of lines so marked, from 0),
    ``content_share`` (of words; 0 without words) and ``kept``. A null text
    has no words and is not kept. Other columns take no part.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["_id"], batch["_text"], strict=True):
                read = read_text(text)
                marks = decode(standard(model, read["features"]) @ model["line"], model["pairs"])
                content = sum(size for size, mark in zip(read["sizes"], marks, strict=True) if mark)
                plain = [place for place, mark in zip(read["places"], marks, strict=True) if not mark]
                rows.append((doc_id, *map(read.get, counts), plain, content / max(1, read["n_words"])))
            yield pd.DataFrame(rows, columns=["_id", *counts, "boilerplate", "content_share"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"_id {kind}, {', '.join(f'{c} long' for c in counts)}, boilerplate array<int>, content_share double"
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (
        docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
        .mapInPandas(run, schema)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= LEAST_CONTENT))
        .withColumnRenamed("_id", id_col)
    )
