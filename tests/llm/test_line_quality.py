"""Line marks and counts against plain Python on small texts."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np

from cinespark.llm import line_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str) -> tuple:
    words = WORD.findall(text)
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_and_decisions_on_odd_texts(spark, odd_docs, odd_texts, no_docs):
    labels = spark.createDataFrame([(1, 1), (2, None), (5, 0), (99, 1)], "doc_id long, quality int")
    model = line_quality.train(odd_docs, labels)
    rows = line_quality.judge(odd_docs, model).collect()
    want = Counter((i, *plain_counts(text or "")) for i, text, _ in odd_texts)
    assert Counter(tuple(row[:6]) for row in rows) == want
    assert all(not row["kept"] for row in rows if row["n_words"] < 10)
    assert line_quality.judge(no_docs, line_quality.train(no_docs, labels)).count() == 0


def test_loud_lines_are_marked_and_decide(spark):
    # Made-up texts: quiet sentences against shouted offers.
    chance = random.Random(2)
    words = "river stone window morning letter garden teacher winter bread travel silent under walked yellow answer".split()
    quiet = [" ".join(chance.choices(words, k=9)) + "." for _ in range(9)]
    loud = [" ".join(f"{word.upper()}!!! $$$" for word in chance.choices(words, k=9)) for _ in range(9)]
    texts = [("\n".join(lines[i:] + lines[:i]), quality) for lines, quality in ((quiet, 1), (loud, 0)) for i in range(9)]
    docs = [(i, text) for i, (text, _) in enumerate(texts)]
    labels = spark.createDataFrame([(i, quality) for i, (_, quality) in enumerate(texts)], "doc_id long, quality int")
    mixed = [(100, "\n".join([*quiet[:6], loud[0], loud[1]])), (101, "\n".join([quiet[0], *loud[:6]]))]
    docs = spark.createDataFrame(docs + mixed, "doc_id long, text string")
    rows = {row["doc_id"]: row for row in line_quality.judge(docs, line_quality.train(docs, labels)).collect()}
    assert [rows[i]["kept"] for i in range(18)] == [True] * 9 + [False] * 9
    assert rows[100]["kept"] and set(rows[100]["boilerplate"]) <= {6, 7}
    assert not rows[101]["kept"]


def test_decoding_finds_the_best_of_all_marks():
    chance = np.random.default_rng(3)
    for lines in range(1, 7):
        for _ in range(20):
            unary, pairs = chance.normal(size=(lines, 2)), chance.normal(size=(2, 2))
            score = {
                marks: sum(unary[i, m] for i, m in enumerate(marks)) + sum(pairs[a, b] for a, b in zip(marks, marks[1:], strict=False))
                for marks in itertools.product((0, 1), repeat=lines)
            }
            assert tuple(line_quality.decode(unary, pairs)) == max(score, key=score.get)


def test_expected_marks_equal_sums_over_all_chains():
    chance = np.random.default_rng(4)
    lengths, pairs = np.array([4, 2]), chance.normal(size=(2, 2))
    unary = chance.normal(size=(4, 2, 2))
    marks, both = line_quality.expected(unary, pairs, lengths)
    total_both = np.zeros((2, 2))
    for d, length in enumerate(lengths):
        weights, counts = {}, np.zeros((length, 2))
        for chain in itertools.product((0, 1), repeat=int(length)):
            weights[chain] = np.exp(sum(unary[i, d, m] for i, m in enumerate(chain)) + sum(pairs[a, b] for a, b in zip(chain, chain[1:], strict=False)))
        for chain, weight in weights.items():
            share = weight / sum(weights.values())
            for i, m in enumerate(chain):
                counts[i, m] += share
            for a, b in zip(chain, chain[1:], strict=False):
                total_both[a, b] += share
        assert np.allclose(marks[:length, d], counts)
    assert np.allclose(both, total_both)
