"""Recommendations: golden rules, and the whole catalogue against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cinespark.operators import recommend as R
from cinespark.plans import range_counts
from cinespark.plans.storage import cut_lineage
from cinespark.sources.tables import read_catalog

from helpers import catalog_rows, duck, golden_catalog, id_scores

DEFAULT = {
    "Anchor": [(2, 3), (12, 3), (3, 2), (4, 2), (10, 2), (11, 2)],
    "Low Edges": [(5, 2), (10, 2)],
    "Blank": [(14, 2)],
    "Unrated": [],
    "Loner": [],
    "ANCHOR": [],
    "": [],
}

WITH_COLLECTION = {
    "Anchor": [(12, 4), (2, 3), (3, 2), (4, 2), (9, 2), (10, 2), (11, 2)],
    "Low Edges": [(5, 2), (10, 2)],
    "Blank": [(14, 2)],
    "Unrated": [],
}


@pytest.mark.parametrize("title,expected", sorted(DEFAULT.items()))
def test_golden_titles(spark, title, expected):
    got = R.recommend_for_title(golden_catalog(spark), title)
    assert id_scores(got) == expected


@pytest.mark.parametrize("title,expected", sorted(WITH_COLLECTION.items()))
def test_golden_titles_with_collection(spark, title, expected):
    got = R.recommend_for_title(golden_catalog(spark), title, R.Rules(use_collection=True))
    assert id_scores(got) == expected


def test_details_pick_lowest_id_and_exact_case(spark):
    cat = golden_catalog(spark)
    assert [r["id"] for r in R.movie_details(cat, "Anchor").collect()] == [1]
    assert R.movie_details(cat, "ANCHOR").count() == 0
    assert R.movie_details(cat, "").count() == 0


def test_similarity_is_not_symmetric(spark):
    cat = golden_catalog(spark)
    assert 3 in [i for i, _ in id_scores(R.recommend_for_title(cat, "Anchor"))]
    assert 1 not in [i for i, _ in id_scores(R.recommend_for_title(cat, "Low Edges"))]


def test_repeated_rows_and_distinct_titles(spark):
    rows = [
        dict(id=1, title="Seed", genres_name=["A"], popularity=10.0, vote_average=5.0),
        # The same candidate stored three times, and a remake sharing its title.
        dict(id=2, title="Twin", genres_name=["A"], popularity=10.0, vote_average=5.0),
        dict(id=2, title="Twin", genres_name=["A"], popularity=10.0, vote_average=5.0),
        dict(id=2, title="Twin", genres_name=["A"], popularity=10.0, vote_average=5.0),
        dict(id=3, title="Twin", genres_name=["A"], popularity=10.0, vote_average=5.0),
        dict(id=4, title=None, genres_name=["A"], popularity=10.0, vote_average=9.0),
        dict(id=5, title=None, genres_name=["A"], popularity=10.0, vote_average=9.0),
    ]
    cat = catalog_rows(spark, rows)
    assert id_scores(R.recommend_for_title(cat, "Seed")) == [
        (2, 3), (2, 3), (2, 3), (3, 3), (4, 2), (5, 2)
    ]
    assert id_scores(R.recommend_distinct_titles(cat, "Seed")) == [(2, 3), (4, 2)]


def test_multiple_shared_genres_count_once(spark):
    rows = [
        dict(id=1, title="Seed", genres_name=["A", "B", "C", None], popularity=10.0, vote_average=5.0),
        dict(id=2, title="Other", genres_name=["C", "B", "A", None], popularity=100.0, vote_average=5.5),
        dict(id=3, title="Null genre only", genres_name=[None], popularity=10.0, vote_average=0.0),
    ]
    got = id_scores(R.recommend_for_title(catalog_rows(spark, rows), "Seed"))
    assert got == [(2, 2)]


def test_very_large_values_still_compare(spark):
    rows = [
        dict(id=1, title="Seed", genres_name=["A"], popularity=2e9, vote_average=5.0),
        dict(id=2, title="Upper edge", genres_name=["A"], popularity=2.4e9, vote_average=9.0),
        dict(id=3, title="Above", genres_name=["A"], popularity=2.4e9 + 1, vote_average=9.0),
        dict(id=4, title="Lower edge", genres_name=["A"], popularity=1.6e9, vote_average=9.0),
    ]
    cat = catalog_rows(spark, rows)
    assert id_scores(R.recommend_for_title(cat, "Seed")) == [(2, 2), (4, 2)]
    lists = R.recommend_all(cat).where("seed_id = 1")
    assert id_scores(lists) == [(2, 2), (4, 2)]


def test_no_seeds_and_no_candidates(spark):
    cat = catalog_rows(spark, [dict(id=1, title="Only", popularity=1.0)])
    none = cat.where("id < 0")
    assert R.recommend_in_rounds(cat, none).count() == 0
    assert R.recommend_in_rounds(none, cat).count() == 0


# Brute force in DuckDB: every seed against every row, then the top ten.
BRUTE_FORCE = """
with s as (
  select id seed_id, coalesce(title, '') s_title,
    list_distinct(list_filter(coalesce(genres_name, []), lambda x: x is not null)) s_genres,
    round(coalesce(popularity, 0) * 1e6)::bigint s_pop,
    round(coalesce(vote_average, 0) * 1e6)::bigint s_rate
  from seeds),
c as (
  select id, title,
    list_distinct(list_filter(coalesce(genres_name, []), lambda x: x is not null)) c_genres,
    round(popularity * 1e6)::bigint c_pop, round(vote_average * 1e6)::bigint c_rate
  from movie_catalog),
p as (
  select seed_id, id, title,
    coalesce(len(list_intersect(s_genres, c_genres)) > 0, false)::int
    + coalesce(c_pop * 5 >= s_pop * 4 and c_pop * 5 <= s_pop * 6, false)::int
    + coalesce(abs(c_rate - s_rate) <= 1000000, false)::int as score
  from s, c where c.title is null or c.title <> s.s_title)
select seed_id, rank, id, title, score from (
  select *, row_number() over (partition by seed_id
    order by score desc, id asc nulls last, title asc nulls last) rank
  from p where score >= 2) where rank <= 10
"""


@pytest.mark.parametrize("plan", ["branches", "rounds"])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_all_movies_equal_brute_force(spark, request, scratch, monkeypatch, which, plan):
    base = request.getfixturevalue(which)
    cat = read_catalog(spark, base)
    # The seed row of each id is fixed first, so both sides use the same one.
    seeds = R.unique_movies(cat)
    seeds.write.parquet(f"{scratch}/seeds")
    seeds = spark.read.parquet(f"{scratch}/seeds")
    if plan == "rounds":
        # Small blocks, so that seeds leave over several rounds.
        monkeypatch.setattr(R, "FIRST_BLOCK_PER_ROW", {3: 10, 2: 5})
        got = R.recommend_in_rounds(cat, seeds).toPandas()
    else:
        got = R.recommend(cat, seeds).toPandas()
    expected = duck(
        {"movie_catalog": f"{base}/movie_catalog.parquet", "seeds": f"{scratch}/seeds"},
        BRUTE_FORCE,
    )
    key = ["seed_id", "rank"]
    got = got.sort_values(key).reset_index(drop=True)
    expected = expected.sort_values(key).reset_index(drop=True)
    assert len(got) == len(expected)
    cols = ["seed_id", "rank", "id", "score"]
    # Rows without id can qualify as candidates; compare them as -1.
    assert (got[cols].fillna(-1).astype("int64").values
            == expected[cols].fillna(-1).astype("int64").values).all()


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_candidate_counts_match_pairs(spark, tables, request):
    # The odd tables repeat rows, which the counts must include.
    cat = read_catalog(spark, request.getfixturevalue(tables))
    counts = {r["seed_id"]: r["candidates"] for r in R.candidate_counts(cat).collect()}
    seeds = R.seed_features(R.unique_movies(cat))
    pairs = R.scored_pairs(seeds, R.candidate_features(cat))
    by_seed = {r["seed_key"]: r["n"] for r in pairs.groupBy("seed_key").agg(F.count("*").alias("n")).collect()}
    assert counts.keys() == {r["id"] for r in cat.filter("id is not null").select("id").distinct().collect()}
    for seed, n in counts.items():
        assert n == by_seed.get(seed, 0)


def test_approx_lists_are_right_and_nearly_complete(spark, small):
    cat = read_catalog(spark, small)
    exact = R.recommend_all(cat).toPandas()
    approx = R.approx_recommend_all(cat).toPandas()
    exact_pairs = set(zip(exact.seed_id, exact.id, exact.score))
    approx_pairs = set(zip(approx.seed_id, approx.id, approx.score))
    assert len(approx_pairs & exact_pairs) >= 0.9 * len(exact_pairs)
    assert set(exact.seed_id) <= set(approx.seed_id)
    for _, g in approx.groupby("seed_id"):
        assert list(g.sort_values("rank")["rank"]) == list(range(1, len(g) + 1))
        ordered = g.sort_values("rank")
        keys = list(zip(-ordered.score, ordered.id))
        assert keys == sorted(keys)


def test_plans_avoid_cartesian_products(spark, tiny):
    cat = read_catalog(spark, tiny)
    plan = R.recommend_all(cat)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "WindowGroupLimit" in plan


def test_seeds_are_broadcast_only_when_counted(spark):
    catalog = golden_catalog(spark)
    seeds, candidates = R.seed_features(catalog), R.candidate_features(catalog)

    def plan(**small):
        return R.scored_pairs(seeds, candidates, **small)._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" not in plan()
    assert "BroadcastHashJoin" in plan(small_seeds=True)
    assert "BroadcastHashJoin" in plan(small_candidates=True)


def test_lowest_rows_of_cells_are_broadcast_to_the_seeds(spark):
    """Seeds have a row for every cell they touch, so these rows must not be shuffled."""
    catalog = golden_catalog(spark)
    pairs = R.scored_pairs(R.seed_features(catalog), R.candidate_features(catalog), cell_limit=5)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in plan


@pytest.mark.parametrize("masked", [True, False])
def test_candidate_counts_do_not_form_pairs(spark, monkeypatch, masked):
    """Counted by ranges over several strips, with null and negative values, frequent titles and many genres."""
    rng = random.Random(5)
    names = ["A", "B", "C", "D", "E"]
    rows = [
        dict(
            id=rng.choice([None, *range(60)]),
            title=rng.choice([None, "", "Often", "Often", f"Film {i % 70}"]),
            genres_name=rng.choice([None, [None], rng.sample(names, rng.randint(0, 4)), rng.sample(names, 2)]),
            popularity=rng.choice([None, -3.0, 0.0, 10.0, 12.0, round(rng.uniform(1, 30), 2)]),
            vote_average=rng.choice([None, 0.0, 5.0, 6.0, round(rng.uniform(0, 10), 1)]),
        )
        for i in range(300)
    ]
    catalog = catalog_rows(spark, rows)
    if not masked:
        monkeypatch.setattr(R, "MASK_BITS", 3)
    pairs = R.scored_pairs(R.seed_features(R.unique_movies(catalog)), R.candidate_features(catalog))
    expected = {r["seed_key"]: r["count"] for r in pairs.groupBy("seed_key").count().collect()}
    monkeypatch.setattr(range_counts, "ROWS_PER_STRIP", 900)
    monkeypatch.setattr(R, "SAME_TITLE_ROWS", 20)

    def forbidden(*args, **kwargs):
        raise AssertionError("pairs were formed")

    with monkeypatch.context() as whole:
        whole.setattr(R, "scored_pairs", forbidden)
        counts = {r["seed_id"]: r["candidates"] for r in R.candidate_counts(catalog).collect()}
    assert counts == {seed: expected.get(seed, 0) for seed in counts}
    assert len(counts) == len({r["id"] for r in rows} - {None})
    monkeypatch.setattr(R, "COUNTED_GENRES", 2)
    assert {r["seed_id"]: r["candidates"] for r in R.candidate_counts(catalog).collect()} == counts


def test_blocks_read_only_files_with_their_ids(spark):
    # Ids come in no order; one is repeated and some are missing.
    ids = spark.range(3000).selectExpr("CASE WHEN id % 10 = 0 THEN NULL WHEN id % 5 = 0 THEN 7 ELSE id * 7919 % 3000 END AS id")
    stored = cut_lineage(R._in_id_order(ids))
    for blocks in R._id_blocks(stored, [100, 1000]):
        parts = [[row["id"] for row in stored.filter(block).collect()] for block in blocks]
        assert sorted(map(str, sum(parts, []))) == sorted(str(row["id"]) for row in ids.collect())
        assert parts[-1] == [None] * 300
        known = [part for part in parts[:-1] if part]
        assert all(max(low) < min(high) for low, high in zip(known, known[1:]))
    last = stored.filter(blocks[-2])
    assert "PushedFilters: [IsNotNull(id), GreaterThan(id," in last._jdf.queryExecution().executedPlan().toString()
    assert last.select(F.input_file_name()).distinct().count() < stored.select(F.input_file_name()).distinct().count()
