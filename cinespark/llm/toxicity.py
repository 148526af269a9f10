"""Toxicity by a weighted finite-state grammar over clauses.

Five small transducers read the words of a clause side by side: insults,
threats, the person addressed, negation and reported speech. They are
composed into one table, so a clause is read once. An insult counts more
when it addresses somebody, and less when it is negated or quoted; a threat
needs an intention, a violent verb and a target. A document's score comes
from the sum over its clauses.

The insults and their weights are learned: words, and beginnings shared by
several words, that labelled toxic documents use in many different places
and clean ones do not. The other word lists are fixed.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinespark.llm.labels import SAMPLE_DOCUMENTS, held_out, training_sample
from cinespark.plans.storage import cut_lineage

#: A document is predicted to be toxic from this score on.
TOXIC = 0.3

#: Words by their part in the grammar, in English, German, French and Spanish.
TARGETS = "you your yourself u ur du dich dir ihr euch dein tu te toi vous ton usted ustedes ti".split()
INTENTIONS = "will gonna going ll shall werde werden vais allons voy vamos".split()
VIOLENCE = "kill hurt beat stab shoot burn destroy strangle töten schlagen tuer tuerai frapper matar matarte golpear".split()
NEGATIONS = "not no never isn aren wasn don nicht kein keine nie pas jamais nunca".split()
REPORTS = "said says say called calls told wrote quoted sagte sagt nannte dit disait dijo dice llamó".split()

#: Beginnings of words that are tried as stems, by length.
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)


class Settings(NamedTuple):
    """What a word or stem must show to count as an insult, and what a score is made from."""

    #: Letters of the shortest stem tried.
    shortest_stem: int
    #: How much better a term's uses are explained if it marks toxic texts than by
    #: chance, in nats. Each word that shares a stem adds ``word_evidence``.
    evidence: float
    word_evidence: float
    #: Independent toxic uses of a term, and words that must share a stem.
    toxic_uses: int
    stem_words: int
    #: Share of a term's uses that must be toxic.
    toxic_share: float
    #: Whether the weight per character counts beside the weight.
    density: bool


#: The settings with the smallest loss in ``toxicity_settings.compare_settings``.
CHOSEN = Settings(
    shortest_stem=6, evidence=9.0, word_evidence=0.0, toxic_uses=3, stem_words=3, toxic_share=0.5, density=True
)

#: Factors on an insult's weight, and the weight of a threat.
ADDRESSED, NEGATED, REPORTED, THREAT = 1.25, 0.5, 0.5, 6.0
#: Words after a negation that it covers.
NEGATION_REACH = 3

CLAUSE = re.compile(r"[.!?;\n]+")
WORD = re.compile(r"[^\W\d_]+")


def _insult(state: int, word: str) -> tuple[int, str]:
    return (1, "insult") if word == "insult" else (state, "")


def _threat(state: int, word: str) -> tuple[int, str]:
    if state == 2 and word == "target":
        return 0, "threat"
    return {"intention": 1, "violence": 2 if state else 0}.get(word, state), ""


def _target(state: int, word: str) -> tuple[int, str]:
    state = 1 if word == "target" else state
    return state, "addressed" if state else ""


def _negation(state: int, word: str) -> tuple[int, str]:
    state = NEGATION_REACH + 1 if word == "negation" else max(0, state - 1)
    return state, "negated" if state else ""


def _report(state: int, word: str) -> tuple[int, str]:
    state = 1 if word == "report" else state
    return state, "reported" if state else ""


TRANSDUCERS = (_insult, _threat, _target, _negation, _report)
PARTS = ("insult", "target", "intention", "violence", "negation", "report", "other")


def compose() -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], float, float]]:
    """All transducers as one: (state, part) to (state, factor of the insult read, weight added)."""
    start = (0,) * len(TRANSDUCERS)
    table, open_states = {}, [start]
    while open_states:
        state = open_states.pop()
        for part in PARTS:
            if (state, part) in table:
                continue
            moves = [machine(s, part) for machine, s in zip(TRANSDUCERS, state, strict=True)]
            after, said = tuple(m[0] for m in moves), {m[1] for m in moves}
            tone = (NEGATED if "negated" in said else 1) * (REPORTED if "reported" in said else 1)
            insult = tone * (ADDRESSED if "addressed" in said else 1) if "insult" in said else 0.0
            table[state, part] = after, insult, THREAT * tone if "threat" in said else 0.0
            open_states.append(after)
    return table


#: Weights of weight, density and constant before labels are seen.
START_FIT = (0.7, 0.7, -3.0)


class Grammar:
    """Scores texts with a lexicon of words and stems and their weights."""

    def __init__(self, words: dict[str, float], stems: dict[str, float], fit: tuple[float, ...] = START_FIT):
        self.words, self.stems, self.fit = words, stems, fit
        self.table = compose()
        lists = {"target": TARGETS, "intention": INTENTIONS, "violence": VIOLENCE, "negation": NEGATIONS, "report": REPORTS}
        self.parts = {word: part for part, own in lists.items() for word in own}
        self.triggers = [*words, *stems, *VIOLENCE]

    def weight(self, word: str) -> float:
        """The word's weight as an insult, 0 if it is none."""
        stems = [self.stems.get(word[:n], 0.0) for n in STEM_LENGTHS if len(word) > n]
        return max(self.words.get(word, 0.0), *stems, 0.0)

    def clause(self, words: list[str]) -> float:
        """The weight of one clause."""
        state, total = (0,) * len(TRANSDUCERS), 0.0
        for word in words:
            weight = self.weight(word)
            state, factor, added = self.table[state, "insult" if weight else self.parts.get(word, "other")]
            total += factor * weight + added
        return total

    def total(self, text: str) -> float:
        """The summed weight of a text's clauses."""
        text = text.lower()
        triggers = [trigger for trigger in self.triggers if trigger in text]
        if not triggers:
            return 0.0
        clauses = CLAUSE.split(text)
        return sum(self.clause(WORD.findall(c)) for c in clauses if any(trigger in c for trigger in triggers))

    def describe(self, text: str) -> tuple[float, float, float]:
        """What a score is made from: the weight, its density, and a constant."""
        total = self.total(text)
        return math.log1p(total), math.log1p(1000 * total / (len(text) + 100)), 1.0

    def score(self, texts: list[str]) -> np.ndarray:
        """Scores of texts, from 0 to 1."""
        rows = np.array([self.describe(text) for text in texts]).reshape(-1, 3)
        return 1 / (1 + np.exp(-rows @ np.array(self.fit)))


def terms_of(word: str) -> list[str]:
    """The word itself and the stems it extends, each marked by a star."""
    return [word, *[f"{word[:n]}*" for n in STEM_LENGTHS if len(word) > n]]


def term_uses(text: str) -> list[tuple[str, str, int]]:
    """Words and stems of a text as (term, word, place), one for each term and word.

    The place, a hash of the words around the term's first use, is the same
    in copies of one passage, which tells them from independent uses.
    """
    words = WORD.findall(text.lower())
    places: dict[str, int] = {}
    uses: dict[tuple[str, str], int] = {}
    for before, word, after in zip(["", *words], words, [*words[1:], ""], strict=False):
        if (word, word) not in uses:
            place = hash_text(f"{before} {after}")
            for term in terms_of(word):
                uses[term, word] = places.setdefault(term, place)
    return [(*pair, place) for pair, place in uses.items()]


def hash_text(text: str) -> int:
    """A hash that is the same in every process."""
    return zlib.crc32(text.encode("utf-8", "replace"))


def count_terms(sample: DataFrame, toxic_uses: int, stem_words: int) -> pd.DataFrame:
    """Uses of each promising term in toxic and clean documents, by half of the sample.

    Returns ``term, words`` (distinct words that share it in toxic documents)
    and ``toxic_0, toxic_1, clean_0, clean_1``. A toxic document counts once
    at most, and copies of a passage count once together. What clean
    documents use is counted only for terms with enough toxic uses, whose
    number the sample bounds.
    """

    def uses(batches):
        for batch in batches:
            rows = [(*use, i % 2) for i, text in zip(batch["doc_id"], batch["text"], strict=True) for use in term_uses(text)]
            yield pd.DataFrame(rows, columns=["term", "word", "place", "half"])

    halves = [F.count_distinct(F.when(F.col("half") == half, F.col("place"))).alias(f"toxic_{half}") for half in (0, 1)]
    toxic = (
        sample.where("label = 1")
        .select("doc_id", "text")
        .mapInPandas(uses, "term string, word string, place long, half long")
        .groupBy("term")
        .agg(*halves, F.count_distinct("word").alias("words"))
        .where(F.col("toxic_0") + F.col("toxic_1") >= toxic_uses)
        .where(~F.col("term").endswith("*") | (F.col("words") >= stem_words))
        .toPandas()
    )
    wanted = sample.sparkSession.sparkContext.broadcast(set(toxic["term"]))

    def misuses(batches):
        counts = Counter()
        for batch in batches:
            for i, text in zip(batch["doc_id"], batch["text"], strict=True):
                terms = {term for word in set(WORD.findall(text.lower())) for term in terms_of(word)}
                counts.update((term, i % 2) for term in terms & wanted.value)
        yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["term", "half", "uses"])

    halves = [F.sum(F.when(F.col("half") == half, F.col("uses")).otherwise(0)).alias(f"clean_{half}") for half in (0, 1)]
    clean = (
        sample.where("label = 0")
        .select("doc_id", "text")
        .mapInPandas(misuses, "term string, half long, uses long")
        .groupBy("term")
        .agg(*halves)
        .toPandas()
    )
    return toxic.merge(clean, on="term", how="left").fillna(0)


def choose_lexicon(
    terms: pd.DataFrame, halves: tuple[int, ...], toxic: int, clean: int, settings: Settings = CHOSEN
) -> tuple[dict, dict]:
    """Words and stems that mark toxic documents in the given halves, with their weights.

    ``toxic`` and ``clean`` count the documents of the whole sample.
    """
    if not toxic:
        return {}, {}
    share = toxic / (toxic + clean) if clean else 0.5
    used = sum(terms[f"toxic_{half}"] for half in halves)
    misused = sum(terms[f"clean_{half}"] for half in halves)
    stem = terms["term"].str.endswith("*")
    purity = used / (used + misused).clip(lower=1)
    evidence = used * np.log(purity.clip(lower=1e-9) / share) + misused * np.log((1 - purity).clip(lower=1e-9) / (1 - share + 1e-9))
    evidence += settings.word_evidence * stem * terms["words"] * len(halves) / 2
    chosen = (used >= settings.toxic_uses) & (evidence >= settings.evidence) & (purity >= settings.toxic_share)
    chosen &= ~stem | ((terms["term"].str.len() > settings.shortest_stem) & (terms["words"] >= settings.stem_words))
    weight = np.log((used + 0.5) / (toxic + 1)) - np.log((misused + 0.5) / (clean + 1))
    weight = weight.clip(lower=0.5)
    return tuple(
        dict(zip(terms["term"][own].str.rstrip("*"), weight[own], strict=True)) for own in (chosen & ~stem, chosen & stem)
    )


def calibrate(x: np.ndarray, labels: np.ndarray, density: bool = CHOSEN.density) -> tuple[float, ...]:
    """A regularised logistic fit of labels on what ``Grammar.describe`` returns."""
    used = np.array([1.0, float(density), 1.0])
    x, start = x * used, np.array(START_FIT) * used
    w = start
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + 0.1 * (w - start)
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w = w - np.linalg.solve(bend, slope)
    return tuple(w.tolist())


def train(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE_DOCUMENTS) -> Grammar:
    """Learn lexicon and calibration from at most ``limit`` labelled documents.

    The calibration sees each document through a lexicon learned from the
    other half, so it knows how often a clean text uses an insult by chance.
    """
    sample = cut_lineage(training_sample(docs, labels, "toxic", limit))
    counts = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    toxic, clean = counts.get(1.0, 0), counts.get(0.0, 0)
    terms = count_terms(sample, CHOSEN.toxic_uses, CHOSEN.stem_words)
    halves = [Grammar(*choose_lexicon(terms, (1 - half,), toxic, clean)) for half in (0, 1)]

    @F.pandas_udf("array<double>")
    def describe(ids: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([halves[i % 2].describe(text) for i, text in zip(ids, texts, strict=True)])

    grammar = Grammar(*choose_lexicon(terms, (0, 1), toxic, clean))
    if toxic and clean:
        rows = sample.select(describe("doc_id", "text").alias("x"), "label").toPandas()
        grammar.fit = calibrate(np.stack(rows["x"]), rows["label"].to_numpy())
    return grammar


def toxicity_score(grammar: Grammar, text: Column) -> Column:
    """The grammar's score of a text, from 0 to 1; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(grammar.score([text or "" for text in texts]))

    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``.

    One row per input row. Null texts count as empty, which is not toxic;
    rows without an id are scored and count as not held out. Columns other
    than ``doc_id`` and ``text`` take no part.
    """
    grammar = train(docs, labels)
    return docs.select("doc_id", held_out().alias("held_out"), toxicity_score(grammar, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC).cast("int")
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that are not toxic."""
    return docs.where(toxicity_score(train(docs, labels), F.col("text")) < TOXIC)
