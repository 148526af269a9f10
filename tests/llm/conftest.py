"""Small made-up documents with odd rows, shared by the tests of corpus operators."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, source string, score string, kept string, hash string, segment string"


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple]:
    """Ids, texts and sources: nulls, empty and very long texts, ties and repeated rows."""
    passage = " ".join(f"word{i}" for i in range(40))
    return [
        (1, passage, "a"),
        (2, passage + " and more", "a"),
        (3, passage, None),
        (4, None, "b"),
        (5, "", "b"),
        (6, " \n\t ", None),
        (7, "short text", "c"),
        (7, "short text", "c"),
        (8, "naïve 😀 日本語 ½ _x_ " * 3000, "c"),
        (9, "x" * 50_000, "c"),
        (None, "no id " + passage, "a"),
        (None, None, None),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with more columns, named like those that operators add."""
    rows = [(i, text, source, "score", "kept", "hash", "segment") for i, text, source in odd_texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
