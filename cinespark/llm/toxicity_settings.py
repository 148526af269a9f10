"""Choosing the settings of the toxicity lexicon by cross-validation.

``compare_settings`` tries a fixed grid on labelled documents that are not held
out, so held-out labels play no part in the choice. Run it again when the
labelled documents change, and put the first row into ``toxicity.CHOSEN``::

    compare_settings(documents, labels)[0]
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinespark.llm.labels import SAMPLE_DOCUMENTS, training_sample
from cinespark.llm.toxicity import STEM_LENGTHS, Grammar, Settings, calibrate, choose_lexicon, count_terms
from cinespark.plans.storage import cut_lineage

#: Values tried, by field of ``Settings``. The longest "shortest stem" allows no stems.
GRID = Settings(
    shortest_stem=(max(STEM_LENGTHS) + 1, 6, 5, 4, 3),
    evidence=(12.0, 9.0, 6.0, 3.0),
    word_evidence=(0.0, 0.5),
    toxic_uses=(3, 2),
    stem_words=(3, 2),
    toxic_share=(0.5, 0.3),
    density=(False, True),
)


def loss(x: np.ndarray, labels: np.ndarray, half: np.ndarray, density: bool) -> float:
    """Mean log loss of each half of the documents under the fit of the other half."""
    total = 0.0
    for own in (half == 0, half == 1):
        scores = x[own] @ np.array(calibrate(x[~own], labels[~own], density))
        total += np.logaddexp(0, np.where(labels[own] == 1, -scores, scores)).sum()
    return float(total / len(labels))


def compare_settings(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE_DOCUMENTS) -> list[tuple[float, Settings]]:
    """``(loss, settings)`` of the whole grid, smallest loss first, stricter settings first among equals.

    Learns from at most ``limit`` labelled documents, as training does. Each
    document is scored with a lexicon and a fit from the half it is not in.
    Without toxic or without clean documents there is nothing to compare, and
    the list is empty.
    """
    sample = cut_lineage(training_sample(docs, labels, "toxic", limit))
    counts = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    toxic, clean = counts.get(1.0, 0), counts.get(0.0, 0)
    if not toxic or not clean:
        return []
    terms = count_terms(sample, min(GRID.toxic_uses), min(GRID.stem_words))

    # Many settings choose the same words; each pair of lexicons is tried once.
    tried: dict[str, int] = {}
    pairs, place = [], {}
    for values in product(*GRID[:-1]):
        lexicons = [choose_lexicon(terms, (1 - half,), toxic, clean, Settings(*values, density=True)) for half in (0, 1)]
        key = repr(lexicons)
        if key not in tried:
            tried[key] = len(pairs)
            pairs.append([Grammar(*lexicon) for lexicon in lexicons])
        place[values] = tried[key]

    @F.pandas_udf("array<double>")
    def describe(ids: pd.Series, texts: pd.Series) -> pd.Series:
        rows = zip(ids, texts, strict=True)
        return pd.Series([[x for pair in pairs for x in pair[i % 2].describe(text)] for i, text in rows])

    spread = sample.repartition(sample.sparkSession.sparkContext.defaultParallelism, "doc_id")
    rows = spread.select("doc_id", "label", describe("doc_id", "text").alias("x")).orderBy("doc_id").toPandas()
    x = np.stack(rows["x"]).reshape(len(rows), len(pairs), 3)
    known, half = rows["label"].to_numpy(), rows["doc_id"].to_numpy() % 2
    losses = {(i, density): loss(x[:, i], known, half, density) for i in range(len(pairs)) for density in GRID.density}
    found = [(losses[place[values], density], Settings(*values, density)) for values in place for density in GRID.density]
    return sorted(found, key=lambda row: row[0])
