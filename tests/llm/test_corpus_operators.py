"""Each operator against a plain Python version on small odd tables."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from glob import glob

import numpy as np
import pytest
from tokenizers import Tokenizer

from cinespark.llm import (
    bpe,
    exact_dedup,
    mixing,
    near_dedup,
    private_data,
    quality,
    repeated_passages,
    topk,
    toxicity,
    warc,
)
from cinespark.llm.shingles import word_hashes


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates_match_grouping_by_text(odd_docs, odd_texts, no_docs):
    groups = defaultdict(list)
    for i, text, _ in odd_texts:
        groups[text or ""].append(i)
    largest = {text: max((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    want = Counter((i, largest[t or ""], len(groups[t or ""]), i == largest[t or ""], sha(t or "")) for i, t, _ in odd_texts)
    assert Counter(map(tuple, exact_dedup.exact_duplicates(odd_docs).collect())) == want
    stays = exact_dedup.distinct_documents(odd_docs)
    assert stays.columns == odd_docs.columns
    assert sorted(row["text"] or "" for row in stays.collect()) == sorted(groups)
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_later_batches_are_checked_against_the_index_of_earlier_ones(spark, no_docs):
    def batch(rows):
        return spark.createDataFrame(rows, "doc_id long, text string")

    def digests(docs):
        return docs.select("doc_id", exact_dedup.text_digest().alias("text_sha256"))

    first = batch([(1, "once"), (2, "twice"), (3, "twice"), (None, None)] + [(i, f"filler {i}") for i in range(100, 400)])
    second = batch([(4, "once"), (9, "twice"), (5, "new"), (6, "new"), (7, ""), (8, "alone"), (3, "twice")])
    index = exact_dedup.build_index(digests(first))
    found = exact_dedup.exact_duplicates(second, index=index).drop("text_sha256").collect()
    assert set(map(tuple, found)) == {
        (4, 1, 1, False), (9, 3, 2, False), (5, 6, 2, False), (6, 6, 2, True), (7, None, 1, False), (8, 8, 1, True), (3, 3, 2, True)
    }

    both = exact_dedup.extend_index(index, digests(second))
    third = batch([(10, "new"), (11, "once"), (12, "twice"), (13, None), (399, "filler 399"), (14, "later")])
    found = exact_dedup.exact_duplicates(third, index=both).drop("text_sha256").collect()
    assert set(map(tuple, found)) == {
        (10, 6, 2, False), (11, 1, 2, False), (12, 3, 4, False), (13, None, 2, False), (399, 399, 1, True), (14, 14, 1, True)
    }
    empty = exact_dedup.build_index(digests(no_docs))
    assert exact_dedup.exact_duplicates(third, index=empty).where("kept").count() == 6
    assert exact_dedup.exact_duplicates(no_docs, index=both).count() == 0


@pytest.mark.parametrize("keys", [1, 2, 3, 7, 64, 150])
def test_perfect_hash_gives_every_key_its_slot(keys):
    chance = random.Random(keys)
    _, _, slots = exact_dedup.displace([[chance.getrandbits(32) for _ in range(3)] for _ in range(keys)])
    assert sorted(slots) == list(range(keys))


def test_tokens_equal_the_tokenizers_library(odd_docs, odd_texts, no_docs):
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(f"{folder}/{bpe.VOCABULARY_FILE}")
    rows = {row["doc_id"]: row for row in bpe.tokenize(odd_docs).collect() if row["doc_id"] is not None}
    for i, text, _ in odd_texts:
        if i is not None:
            ids = library.encode(text or "", add_special_tokens=False).ids
            assert np.frombuffer(rows[i]["ids"], "<u4").tolist() == ids
            assert rows[i]["decoded"] == library.decode(ids, skip_special_tokens=False)
    encoder = bpe.Encoder(bpe.read_vocabulary())
    parts = ["a", "aaaa", "ing", " ", "  ", "\n", "é", "😀", "'re", "_", "²", "100", "<|endoftext|>", "...", "\x1c", "\x00"]
    chance = random.Random(1)
    for _ in range(2000):
        text = "".join(chance.choices(parts, k=chance.randint(0, 20)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert bpe.tokenize(no_docs).count() == 0


def filled(sizes: dict, weights: dict) -> dict:
    """Budgets by sharing, capping and sharing again until none is above its limit."""
    budget, full = {}, set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        open_weight = sum(weights[s] for s in sizes if s not in full)
        budget = {s: 2.0 * sizes[s] if s in full else left * weights[s] / open_weight for s in sizes}
        above = {s for s in sizes if s not in full and budget[s] > 2 * sizes[s]}
        if not above:
            return budget
        full |= above


def test_mix_meets_the_budgets(spark, odd_docs, no_docs):
    chance = random.Random(3)
    rows = [(i, "w " * chance.randint(0, 30), chance.choice("aaaaaaaabbbcd")) for i in range(600)] + [(600, None, "e"), (601, "w", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    names = sorted((s for s in sizes if s), key=lambda s: s) + [None]
    want = filled(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)})
    plan = mixing.mix_plan(docs).collect()
    assert len(plan) == len(rows)
    taken = Counter()
    for row in plan:
        assert row["target"] == pytest.approx(want[row["source"]])
        assert 0 <= row["taken"] <= 2 * row["size"]
        taken[row["source"]] += row["taken"]
    assert all(abs(taken[s] - want[s]) <= 1 for s in names)
    assert sorted(map(tuple, mixing.mix_plan(docs.repartition(5)).collect()), key=str) == sorted(map(tuple, plan), key=str)
    mixed = Counter()
    for row in mixing.mixed_documents(docs).collect():
        mixed[row["source"]] += len((row["text"] or "").split())
    assert all(abs(mixed[s] - want[s]) <= 30 for s in names)
    assert mixing.mix_plan(odd_docs).count() == odd_docs.count()
    assert mixing.mix_plan(no_docs).count() == 0 and mixing.mixed_documents(no_docs).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    random_numbers = np.random.default_rng(4)
    rows = [(i, (random_numbers.integers(-3, 4, 8) / 4).tolist()) for i in range(120)]
    rows += [(200, None), (201, [1.0, None]), (202, [float("nan")] * 8), (203, [float("inf")] * 8), (204, []), (205, [1.0, 1.0])]
    rows += [(None, [1.0] * 8), (206, [1e30] + [0.0] * 7)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    usable = {i: [int(np.floor(256 * x)) for x in v] + [0] * (8 - len(v)) for i, v in rows if i is not None and i not in (200, 201, 202, 203)}
    want = []
    for q in (i for i in usable if i % 10 == 0):
        scored = sorted((-sum(a * b for a, b in zip(usable[q], v, strict=True)), i) for i, v in usable.items() if i != q)
        want += [(q, rank + 1, i, min(max(-s, -(2**63)), 2**63 - 1)) for rank, (s, i) in enumerate(scored[:5])]
    got = topk.nearest(vectors, vectors.where("vec_id % 10 = 0"))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert topk.nearest(vectors.where("vec_id < 3"), vectors.where("vec_id = 0")).count() == 2
    assert topk.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_repeated_passages_match_brute_force(odd_docs, odd_texts, no_docs):
    texts = sorted((i, text or "") for i, text, _ in odd_texts if i is not None)
    first, want = {}, {}
    for i, text in texts:
        words = text.encode().split()
        stays = [True] * len(words)
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at : at + 13]), i) < i:
                stays[at : at + 13] = [False] * 13
        want[i] = (len(words), stays.count(False), b" ".join(w for w, s in zip(words, stays, strict=True) if s).decode())
    rows = repeated_passages.remove_repeats(odd_docs).collect()
    assert len(rows) == len(odd_texts)
    assert {row["doc_id"]: tuple(row)[1:] for row in rows if row["doc_id"] is not None} == want
    assert all(row["n_removed"] == 0 for row in rows if row["doc_id"] is None)
    assert repeated_passages.remove_repeats(no_docs).count() == 0


def test_near_duplicates_find_edited_copies(spark, odd_docs, no_docs):
    chance = random.Random(5)
    rows, group = [], {}
    for base in range(30):
        words = [f"w{chance.randrange(5000)}" for _ in range(200)]
        for copy in range(chance.randint(1, 6)):
            edited = list(words)
            if copy:
                edited[chance.randrange(200)] = "edited"
            group[len(rows)] = base
            rows.append((len(rows), " ".join(edited)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    smallest = {}
    for i, base in group.items():
        smallest.setdefault(base, i)
    found = {row["doc_id"]: row["class_id"] for row in near_dedup.near_duplicates(docs).collect()}
    assert found == {i: smallest[base] for i, base in group.items()}
    odd = near_dedup.near_duplicates(odd_docs).collect()
    by_id = {row["doc_id"]: row["class_id"] for row in odd}
    assert len(odd) == 12 and by_id[3] == by_id[2] == 1 and by_id[5] == by_id[6] == 4 and by_id[None] is None
    assert near_dedup.without_near_duplicates(odd_docs).columns == odd_docs.columns
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_near_duplicates_of_one_template_are_told_apart(spark):
    # Made-up pages of one template: alike in pairs, while pages of different pairs are less alike than a class asks for.
    chance = random.Random(8)
    template = [f"t{i}" for i in range(420)]
    rows = []
    for pair in range(60):
        own = [f"p{pair}w{i}" for i in range(12)]
        for copy in range(2):
            edited = [f"c{copy}p{pair}w{i}" for i in range(42)]
            rows.append((len(rows), " ".join(template + own + edited)))
    chance.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row["doc_id"]: row["class_id"] for row in near_dedup.near_duplicates(docs).collect()}
    sets = {i: near_dedup.shingles_of(word_hashes(text)) for i, text in rows}
    assert near_dedup.similarity(sets[0], sets[1]) >= near_dedup.SIMILARITY > near_dedup.similarity(sets[0], sets[2])
    assert found == {i: i - i % 2 for i, _ in rows}


def test_signatures_estimate_probability_jaccard():
    random_numbers = np.random.default_rng(6)
    keys = random_numbers.integers(1, 2**63, 400, dtype=np.uint64)
    a = (np.sort(keys[:300]), random_numbers.integers(1, 4, 300))
    b = (np.sort(keys[60:]), random_numbers.integers(1, 4, 340))
    weights = [dict(zip(x[0].tolist(), x[1].tolist(), strict=True)) for x in (a, b)]
    total = 0.0
    for i in weights[0].keys() & weights[1].keys():
        total += 1 / sum(max(w.get(j, 0) / w[i] for w in weights) for j in weights[0].keys() | weights[1].keys())
    assert near_dedup.similarity(a, b) == pytest.approx(total)
    signed = near_dedup.signatures([a, b], registers=4000)
    assert (signed[0] == signed[1]).mean() == pytest.approx(total, abs=0.04)


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_private(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_private_data_matches_plain_patterns(spark, odd_docs, no_docs):
    # All addresses, numbers and cards here are made up for the test.
    chance = random.Random(7)
    parts = ["a@b.co", "@", ".", "x", " ", "-", "+49 (30) 1234-5678", "4111 1111 1111 1111", "10.0.0.1", "999.1.2.3", "7", "_", "é😀", "\x01", "%", "1.2.3.4.5"]
    texts = ["".join(chance.choices(parts, k=chance.randint(0, 14))) for _ in range(500)] + ["a" * 60_000, "1" * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in private_data.find_private_data(docs).collect():
        text = texts[row["doc_id"]]
        want = sorted(
            (m.start(), number, m.end())
            for number, (kind, pattern) in enumerate(PATTERNS.items())
            if not (kind == "email" and len(text) > 50_000)
            for m in re.finditer(pattern, text)
            if len(m[0]) < 4000 and is_private(kind, m[0])
        )
        assert [tuple(span) for span in row["base"]] == want, text[:200]
    assert private_data.find_private_data(odd_docs).count() == odd_docs.count()
    assert private_data.find_private_data(no_docs).count() == 0


def test_words_that_name_an_entity_are_marked(spark):
    # The person, the address and the sentences are made up for the test.
    texts = ["write to kowalczyk at mail@example.org now"] * 3 + ["write to somebody now"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = private_data.find_private_data(docs)
    clean = {row["doc_id"]: row["clean"] for row in docs.join(found, "doc_id").select("doc_id", private_data.sanitise(docs["text"], found["spans"]).alias("clean")).collect()}
    assert clean[0] == "write to [term] at [email] now" and clean[5] == texts[5]


def test_disclosing_words_are_marked_in_every_text(spark):
    # The people, the addresses and the sentences are made up for the test.
    far = "and so on " * 30
    texts = [f"kowalczyk {far}mail@example.org"] * 3 + ["ask kowalczyk again"] + ["Bo wrote from bo@example.net"] + [f"{far}wrote from again"] * 100
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = private_data.find_private_data(docs)
    clean = {row["doc_id"]: row["clean"] for row in docs.join(found, "doc_id").select("doc_id", private_data.sanitise(docs["text"], found["spans"]).alias("clean")).collect()}
    assert clean[0] == f"[term] {far}[email]"
    assert clean[3] == "ask [term] again"
    assert clean[4] == "[term] wrote from [email]"
    assert clean[5] == texts[5]


def labelled(spark, good: list[str], bad: list[str], column: str):
    """Documents of two kinds and labels for all of them."""
    rows = [(i, text, int(text in good)) for i, text in enumerate(good + bad)]
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    return docs, spark.createDataFrame([(row[0], row[2]) for row in rows], f"doc_id long, {column} int")


def held_out_accuracy(scored, labels, column: str) -> float:
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 20
    return sum(row["predicted"] == row[column] for row in rows) / len(rows)


def test_quality_model_tells_noise_from_prose(spark, odd_docs, no_docs):
    chance = random.Random(8)
    words = [f"{a}{b}" for a in ("re", "mo", "ta", "li") for b in ("na", "sil", "ko", "ter", "dun")]
    good = [" ".join(chance.choices(words, k=chance.randint(5, 300))) for _ in range(120)]
    bad = ["$$$ ".join(chance.choices(words, k=chance.randint(5, 300))) for _ in range(60)]
    docs, labels = labelled(spark, good, bad, "quality")
    assert held_out_accuracy(quality.score_quality(docs, labels), labels, "quality") > 0.95
    odd = quality.score_quality(odd_docs, labels).collect()
    assert len(odd) == 12 and all(0 <= row["score"] <= 1 for row in odd)
    assert quality.score_quality(no_docs, labels.limit(0)).count() == 0


def test_quality_gradients_match_differences():
    random_numbers = np.random.default_rng(9)
    bags, starts, labels = random_numbers.normal(size=(7, 12)), np.array([0, 3, 4]), np.array([1.0, 0.0, 1.0])
    model = quality.fit([], np.zeros(0))
    model = {name: random_numbers.normal(0, 0.5, np.shape(value)) for name, value in model.items() if name not in ("mean", "scale")}

    def loss(m):
        score = quality.forward(m, bags, starts)["score"]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, slope in quality.gradients(model, bags, starts, labels).items():
        place = (0,) * np.ndim(slope)
        moved = [{**model, name: model[name].copy()} for _ in range(2)]
        moved[0][name][place] += 1e-5
        moved[1][name][place] -= 1e-5
        assert (loss(moved[0]) - loss(moved[1])) / 2e-5 == pytest.approx(np.asarray(slope)[place], abs=1e-6)


def test_toxicity_learns_insults_and_reads_clauses(spark, odd_docs, no_docs):
    # The insult is an invented word.
    chance = random.Random(10)
    words = [f"{a}{b}" for a in ("re", "mo", "ta", "li") for b in ("na", "sil", "ko", "ter", "dun")]
    clean = [" ".join(chance.choices(words, k=60)) for _ in range(160)]
    toxic = [" ".join(chance.sample([*chance.choices(words, k=60), "grumpf", "grumpf"], 62)) for _ in range(40)]
    docs, labels = labelled(spark, toxic, clean, "toxic")
    assert held_out_accuracy(toxicity.score_toxicity(docs, labels), labels, "toxic") > 0.95
    grammar = toxicity.Grammar({"grumpf": 4.0}, {})
    plain, addressed, negated, quoted = (
        grammar.total(text) for text in ("such a grumpf", "you are a grumpf", "he is not a grumpf", "she said grumpf")
    )
    assert addressed > plain > negated and plain > quoted
    assert grammar.total("I will hurt you") > 0 == grammar.total("I will see you")
    odd = toxicity.score_toxicity(odd_docs, labels).collect()
    assert len(odd) == 12 and all(0 <= row["score"] <= 1 for row in odd)
    assert toxicity.score_toxicity(no_docs, labels.limit(0)).count() == 0


def test_derived_records_can_be_read_back(spark, scratch):
    # A made-up page, and one without address and body.
    page = "<html><head><title>A &amp; B</title></head><body><script>no</script><p>One &lt;two&gt;</p><a href='/x'>three</a> é</body>"
    pages = spark.createDataFrame([(1, "http://example.com/a b", page), (2, None, None)], "page_id long, url string, html string")
    records = warc.derive(pages, "2026-01-01T00:00:00Z")
    warc.write_files(records, f"{scratch}/warc")
    data = b"".join(gzip.open(name).read() for name in sorted(glob(f"{scratch}/warc/part-*")))
    read = []
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        length = int(headers["Content-Length"])
        assert headers["WARC-Block-Digest"] == f"sha256:{hashlib.sha256(rest[:length]).hexdigest()}"
        assert rest[length : length + 4] == b"\r\n\r\n"
        read.append((headers, rest[:length].decode()))
        data = rest[length + 4 :]
    assert len(read) == 4
    texts = {h["WARC-Refers-To"]: block for h, block in read if h["WARC-Type"] == "conversion"}
    assert sorted(texts.values()) == ["", "One <two>\nthree é"]
    assert len({h["WARC-Refers-To"] for h, _ in read}) == 2 and len({h["WARC-Record-ID"] for h, _ in read}) == 4


def test_word_hashes_follow_ascii_white_space():
    hashes = word_hashes("ab\x0bcd  x ab\r\n" + "y" * 300_000)
    assert len(hashes) == 5 and hashes[0] == hashes[3] and len(set(hashes.tolist())) == 4
