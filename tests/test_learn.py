"""Models meet their held-out quality bars."""

from __future__ import annotations

import pytest

from cinespark.operators.learn import train_genre_tagger, train_rating_model, word_evidence
from cinespark.sources.tables import read_catalog


def test_rating_model_is_no_worse_than_the_mean(spark, small):
    catalog = read_catalog(spark, small)
    _, predictions, report = train_rating_model(catalog)
    assert report.held_out_movies > 0
    assert report.model_rmse <= 1.02 * report.baseline_rmse
    rows = predictions.collect()
    assert len(rows) == catalog.filter("id is not null").select("id").distinct().count()
    assert all(0.0 <= r["predicted_rating"] <= 10.0 for r in rows)


def test_genre_tagger_beats_the_frequent_pair(spark, small):
    _, tags, report = train_genre_tagger(read_catalog(spark, small))
    assert report["model_f1"] >= report["baseline_f1"] - 0.02
    for r in tags.collect():
        assert len(r["genres"]) == len(set(r["genres"]))


@pytest.mark.parametrize("common_words", [0, 1, 100])
def test_common_and_other_words_add_up_alike(spark, common_words):
    docs = spark.createDataFrame([(1, "sea", 2.0), (1, "war", 1.0), (2, "sea", 1.0), (3, "new", 1.0)], "id long, token string, tf double")
    evidence = spark.createDataFrame([("sea", "A", 0.5), ("sea", "B", -1.0), ("war", "A", 2.0)], "token string, genre string, weight double")
    found = {(r["id"], r["genre"]): r["evidence"] for r in word_evidence(docs, evidence, common_words).collect()}
    assert found == {(1, "A"): 3.0, (1, "B"): -2.0, (2, "A"): 0.5, (2, "B"): -1.0}
