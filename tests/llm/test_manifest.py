"""Manifests against a tree that is hashed in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cinespark.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, root string, tree string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row[:5]))


def climb(digests: list[str]) -> tuple[str, list[list]]:
    """The top digest, and beside each first one the siblings on its way up."""
    paths = [[] for _ in digests]
    level = 0
    while len(digests) > 1:
        for i, path in enumerate(paths):
            other = (i >> level) ^ 1
            path += digests[other : other + 1]
        digests = [digest(*digests[i : i + 2]) for i in range(0, len(digests), 2)]
        level += 1
    return digests[0], paths


def plain(rows: list[tuple]) -> dict:
    """Leaf, subroot, root and proof by leaf."""
    def by_value(value):
        return value is not None, (value if isinstance(value, int) else (value or "").encode())

    langs = sorted({row[2] for row in rows}, key=by_value)
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: (by_value(r[0]) if r[0] is not None else (False, 0), leaf(r))) for lang in langs]
    trees = [climb([leaf(row) for row in group]) for group in groups]
    root, tops = climb([top for top, _ in trees])
    found = {}
    for group, (subroot, paths), top in zip(groups, trees, tops, strict=True):
        for row, path in zip(group, paths, strict=True):
            found.setdefault(leaf(row), set()).add((subroot, root, digest(*path, *top)))
    return found


@pytest.mark.parametrize("levels", [2, manifest.LEVELS])
def test_manifest_equals_a_plain_tree_and_finds_changes(spark, levels):
    rows = [(i, f"s{i % 3}", ["en", "de", None, "en", "é"][i % 5], i, f"text {i} ü") for i in range(61)]
    rows += [(70, None, "one", None, None), (None, "a", "en", 1, "no id"), (5, "s2", "en", 5, "again"), (5, "s2", "en", 5, "again")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    built = manifest.build(docs, levels=levels)
    want = plain(rows)
    same = manifest.verify(built, docs).collect()
    assert len(same) == len(rows) and all(row["verified"] for row in same)
    assert all((row["subroot"], row["root"], row["proof_sha256"]) in want[row["leaf"]] for row in same)
    assert {row["leaf"] for row in same} == set(want)
    changed = docs.where("doc_id is null or doc_id != 9").withColumn("text", F.when(F.col("doc_id") == 8, "new").otherwise(F.col("text")))
    found = manifest.verify(built, changed).where("not verified").collect()
    assert sorted((row["doc_id"], row["folded_root"] is None) for row in found) == [(8, False), (9, True)]


def test_manifest_of_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    built = manifest.build(docs)
    assert built.root is None
    assert manifest.verify(built, docs).count() == 0
