"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the document has a label. Every
passage is described by its characters and words and encoded by a small
layer; a gated attention layer weighs the passages, and the weighted sum of
their encodings gives the document's score. So a long document can be judged
by the passages that matter. The weights are learned together by gradient
descent on a bounded sample of labelled documents; scoring is one map over
all documents.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinespark.llm.labels import SAMPLE_DOCUMENTS, held_out, training_sample

#: Words in a passage.
PASSAGE_WORDS = 100
#: Width of the encoding and of the attention layer, steps and rate of learning.
WIDTH = 12
STEPS = 400
RATE = 0.03
DECAY = 1e-3

#: A document is predicted to be good from this score on.
GOOD = 0.7

#: Characters by kind: other, lower case, upper case, digit, usual marks, loud marks, rules, other signs.
KINDS = {
    1: "abcdefghijklmnopqrstuvwxyz",
    2: "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    3: "0123456789",
    4: ".,;:'\"-()?",
    5: "!",
    6: "|/\\_=",
    7: "#$%&*+<>@[]^`{}~",
}
KIND_OF_BYTE = np.zeros(256, np.uint8)
for _kind, _characters in KINDS.items():
    KIND_OF_BYTE[list(_characters.encode())] = _kind
KIND_OF_BYTE[128:] = 1


def passages(text: str) -> np.ndarray:
    """One row of features per passage; a text without words has one passage of zeros.

    Features are the shares of each kind of character, the shares of words
    that repeat the word before them and of distinct words, and mean word
    length.
    """
    words = text.split()
    rows = []
    for start in range(0, len(words), PASSAGE_WORDS):
        part = words[start : start + PASSAGE_WORDS]
        data = np.frombuffer("".join(part).encode("utf-8", "replace"), np.uint8)
        kinds = np.bincount(KIND_OF_BYTE[data], minlength=8) / len(data)
        n = len(part)
        again = sum(map(eq, part, part[1:])) / n
        rows.append([*kinds, again, len(set(part)) / n, min(len(data) / n, 40) / 10, n / PASSAGE_WORDS])
    return np.array(rows) if rows else np.zeros((1, 12))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def forward(model: dict, bags: np.ndarray, starts: np.ndarray) -> dict:
    """Every layer's output for passages ``bags``; each document's begin at ``starts``."""
    sizes = np.diff([*starts, len(bags)])
    encoded = np.tanh(bags @ model["encode"] + model["encode_bias"])
    seen, gate = np.tanh(encoded @ model["see"]), _sigmoid(encoded @ model["gate"])
    strength = (seen * gate) @ model["attend"]
    strength = np.exp(strength - np.repeat(np.maximum.reduceat(strength, starts), sizes))
    weight = strength / np.repeat(np.add.reduceat(strength, starts), sizes)
    pooled = np.add.reduceat(encoded * weight[:, None], starts, axis=0)
    score = _sigmoid(pooled @ model["score"] + model["score_bias"])
    return {"sizes": sizes, "encoded": encoded, "seen": seen, "gate": gate, "weight": weight, "pooled": pooled, "score": score}


def gradients(model: dict, bags: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict:
    """Gradients of the mean cross-entropy."""
    out = forward(model, bags, starts)
    encoded, seen, gate, weight = out["encoded"], out["seen"], out["gate"], out["weight"]
    error = (out["score"] - labels) / len(labels)
    to_pooled = np.repeat(np.outer(error, model["score"]), out["sizes"], axis=0)
    to_weight = (to_pooled * encoded).sum(1)
    mean = np.repeat(np.add.reduceat(to_weight * weight, starts), out["sizes"])
    to_strength = weight * (to_weight - mean)
    to_seen = np.outer(to_strength, model["attend"]) * gate * (1 - seen**2)
    to_gate = np.outer(to_strength, model["attend"]) * seen * gate * (1 - gate)
    to_encoded = to_pooled * weight[:, None] + to_seen @ model["see"].T + to_gate @ model["gate"].T
    to_encoded *= 1 - encoded**2
    return {
        "encode": bags.T @ to_encoded,
        "encode_bias": to_encoded.sum(0),
        "see": encoded.T @ to_seen,
        "gate": encoded.T @ to_gate,
        "attend": (seen * gate).T @ to_strength,
        "score": out["pooled"].T @ error,
        "score_bias": error.sum(),
    }


def fit(bags: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> dict:
    """Learn a model from bags of passages. Without examples every score is one half."""
    features = 12
    random = np.random.default_rng(seed)
    shapes = {"encode": (features, WIDTH), "see": (WIDTH, WIDTH), "gate": (WIDTH, WIDTH), "attend": (WIDTH,)}
    model = {name: random.normal(0, 0.3, shape) for name, shape in shapes.items()}
    model |= {"encode_bias": np.zeros(WIDTH), "score": np.zeros(WIDTH), "score_bias": np.zeros(())}
    if not bags:
        return model | {"mean": np.zeros(features), "scale": np.ones(features)}
    flat = np.concatenate(bags)
    starts = np.cumsum([0, *map(len, bags[:-1])])
    mean, scale = flat.mean(0), flat.std(0) + 1e-3
    flat = np.clip((flat - mean) / scale, -8, 8)
    first = {name: np.zeros_like(value) for name, value in model.items()}
    second = {name: np.zeros_like(value) for name, value in model.items()}
    for step in range(1, STEPS + 1):
        for name, slope in gradients(model, flat, starts, labels).items():
            slope = slope + DECAY * model[name]
            first[name] = 0.9 * first[name] + 0.1 * slope
            second[name] = 0.99 * second[name] + 0.01 * slope**2
            move = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
            model[name] = model[name] - RATE * move
    return model | {"mean": mean, "scale": scale}


def score_bags(model: dict, bags: list[np.ndarray]) -> np.ndarray:
    """Scores from 0 to 1 of documents given as bags of passages."""
    if not bags:
        return np.zeros(0)
    flat = np.clip((np.concatenate(bags) - model["mean"]) / model["scale"], -8, 8)
    return forward(model, flat, np.cumsum([0, *map(len, bags[:-1])]))["score"]


def train(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE_DOCUMENTS) -> dict:
    """Fit on at most ``limit`` labelled documents; only their features reach the driver."""

    def describe(batches):
        for batch in batches:
            bags = [passages(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bag": [b.ravel() for b in bags], "label": batch["label"]})

    sample = training_sample(docs, labels, "quality", limit)
    rows = sample.mapInPandas(describe, "doc_id long, bag array<double>, label double").toPandas()
    rows = rows.sort_values(["doc_id", "label"], kind="stable")
    return fit([np.asarray(bag).reshape(-1, 12) for bag in rows["bag"]], rows["label"].to_numpy())


def quality_score(model: dict, text: Column) -> Column:
    """The model's score of a text, from 0 to 1; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_bags(model, [passages(text or "") for text in texts]))

    return score(text)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``.

    One row per input row. Empty and null texts get the score of a passage
    without words; rows without an id are scored and count as not held out.
    Columns other than ``doc_id`` and ``text`` take no part.
    """
    model = train(docs, labels)
    return docs.select("doc_id", held_out().alias("held_out"), quality_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int")
    )
