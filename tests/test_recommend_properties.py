"""Property: recommendations equal a plain Python brute force on random
catalogues built around the band edges."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinespark.operators import recommend as R

from helpers import catalog_rows

# Values chosen to sit on, just inside and just outside band edges.
POPULARITY = [None, -1.0, 0.0, 0.8, 1.0, 1.2, 9.6, 12.0, 14.4, 9.599, 14.401, 100.0]
RATING = [None, 0.0, 1.0, 2.0, 7.3, 8.3, 9.3, 7.299, 9.301, 10.0]
GENRES = [None, [], ["A"], ["B"], ["A", "B"], ["B", "A", None], [None], ["a"]]
TITLES = [None, "", "x", "y", "z"]

movie = st.fixed_dictionaries(
    {
        "id": st.one_of(st.none(), st.integers(1, 12)),
        "title": st.sampled_from(TITLES),
        "genres_name": st.sampled_from(GENRES),
        "popularity": st.sampled_from(POPULARITY),
        "vote_average": st.sampled_from(RATING),
    }
)


def _fixed(x):
    return None if x is None else int((Decimal(str(x)) * 1_000_000).to_integral_value())


def brute_force(rows, seed):
    s_title = seed["title"] if seed["title"] is not None else ""
    s_genres = {g for g in (seed["genres_name"] or []) if g is not None}
    s_pop = _fixed(seed["popularity"] if seed["popularity"] is not None else 0.0)
    s_rate = _fixed(seed["vote_average"] if seed["vote_average"] is not None else 0.0)
    out = []
    for c in rows:
        if c["title"] is not None and c["title"] == s_title:
            continue
        c_genres = {g for g in (c["genres_name"] or []) if g is not None}
        c_pop, c_rate = _fixed(c["popularity"]), _fixed(c["vote_average"])
        score = int(bool(s_genres & c_genres))
        score += int(c_pop is not None and 4 * s_pop <= 5 * c_pop <= 6 * s_pop)
        score += int(c_rate is not None and abs(c_rate - s_rate) <= 1_000_000)
        if score >= 2:
            out.append((score, c["id"], c["title"]))
    big = float("inf")
    out.sort(key=lambda t: (-t[0], big if t[1] is None else t[1], "\U0010ffff" if t[2] is None else t[2]))
    return [(i, sc) for sc, i, _ in out[:10]]


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(movie, min_size=2, max_size=14))
def test_lists_equal_brute_force(spark, rows):
    cat = catalog_rows(spark, rows)
    # One seed row per id: the first row listed for it.
    seeds, seen = [], set()
    for r in rows:
        if r["id"] is not None and r["id"] not in seen:
            seen.add(r["id"])
            seeds.append(r)
    seed_df = catalog_rows(spark, seeds)
    expected = {s["id"]: brute_force(rows, s) for s in seeds}
    for plan in ("branches", "rounds"):
        saved = R.FIRST_BLOCK_PER_ROW
        try:
            if plan == "rounds":
                # Tiny blocks, so that seeds leave over several rounds.
                R.FIRST_BLOCK_PER_ROW = {3: 1, 2: 1}
                got_df = R.recommend_in_rounds(cat, seed_df)
            else:
                got_df = R.recommend(cat, seed_df)
            got = {}
            for r in got_df.orderBy("seed_id", "rank").collect():
                got.setdefault(r["seed_id"], []).append((r["id"], r["score"]))
        finally:
            R.FIRST_BLOCK_PER_ROW = saved
        for seed_id, want in expected.items():
            assert got.get(seed_id, []) == want, (plan, seed_id)
