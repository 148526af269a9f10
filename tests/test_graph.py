"""Graph jobs against plain Python versions on made-up graphs."""

from __future__ import annotations

import numpy as np

from cinespark.operators import graph
from cinespark.operators.graph import connected_components, link_rank

EDGES = [(1, 2), (2, 3), (3, 1), (4, 5), (6, 6), (7, 8), (8, 9), (9, 10), (10, 11), (11, 12), (12, 13)]
NODES = list(range(1, 16))


def _frames(spark):
    nodes = spark.createDataFrame([(n,) for n in NODES], "node bigint")
    edges = spark.createDataFrame(EDGES, "src bigint, dst bigint")
    return nodes, edges


def test_components_match_union_find(spark):
    parent = {n: n for n in NODES}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in EDGES:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    expected = {n: min(m for m in NODES if find(m) == find(n)) for n in NODES}
    nodes, edges = _frames(spark)
    got = {r["id"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert got == expected


def test_rank_matches_power_iteration(spark):
    n = len(NODES)
    index = {v: i for i, v in enumerate(NODES)}
    out = {v: [b for a, b in EDGES if a == v] for v in NODES}
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.full(n, 0.15 / n)
        dangling = sum(r[index[v]] for v in NODES if not out[v])
        nxt += 0.85 * dangling / n
        for v in NODES:
            for w in out[v]:
                nxt[index[w]] += 0.85 * r[index[v]] / len(out[v])
        r = nxt
    nodes, edges = _frames(spark)
    got = {row["id"]: row["rank_score"] for row in link_rank(nodes, edges).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in NODES:
        assert abs(got[v] - r[index[v]]) < 1e-9


def _solve_rank(nodes, edges, d=0.85):
    """The stationary rank by a direct linear solve, dangling mass spread evenly."""
    n = len(nodes)
    index = {v: i for i, v in enumerate(nodes)}
    out = {v: sorted({b for a, b in edges if a == v}) for v in nodes}
    m = np.zeros((n, n))
    for v in nodes:
        targets = out[v] or nodes
        for w in targets:
            m[index[w], index[v]] += 1.0 / len(targets)
    r = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    return {v: r[index[v]] for v in nodes}


def test_rank_matches_a_linear_solve_on_random_graphs(spark):
    rng = np.random.default_rng(7)
    for size, links in [(30, 60), (45, 40)]:
        nodes = list(range(100, 100 + size))
        # Random links; some nodes send none and some take part in none.
        senders = nodes[: size * 2 // 3]
        edges = sorted(
            {(int(rng.choice(senders)), int(rng.choice(nodes))) for _ in range(links)}
        )
        expected = _solve_rank(nodes, edges)
        got = {
            row["id"]: row["rank_score"]
            for row in link_rank(
                spark.createDataFrame([(v,) for v in nodes], "node bigint"),
                spark.createDataFrame(edges, "src bigint, dst bigint"),
            ).collect()
        }
        assert set(got) == set(nodes)
        assert abs(sum(got.values()) - 1.0) < 1e-9
        for v in nodes:
            assert abs(got[v] - expected[v]) < 1e-9


def test_components_settle_when_links_reach_beyond_the_nodes(spark):
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "node bigint")
    edges = spark.createDataFrame([(2, 9), (9, 1)], "src bigint, dst bigint")
    got = {r["id"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert {v: got[v] for v in (1, 2, 3)} == {1: 1, 2: 1, 3: 3}


def _few_listed(spark):
    """Many nodes point to few: 400 nodes, 300 that send links, 3 that receive them."""
    edges = [(n, 200 + n % 2) for n in range(1, 301) if n not in (200, 201)] + [(200, 399), (399, 200)]
    return spark.range(1, 401).withColumnRenamed("id", "node"), spark.createDataFrame(edges, "src bigint, dst bigint")


def test_component_rounds_hold_listed_nodes_only(spark, monkeypatch):
    nodes, edges = _few_listed(spark)
    held, keep = [], graph._keep

    def kept(df, round_no):
        held.append(df.count())
        return keep(df, round_no)

    monkeypatch.setattr(graph, "_keep", kept)
    components = {r["id"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert held and max(held) == 3
    assert components == {n: n if n > 300 else 2 - n % 2 for n in range(1, 401)} | {399: 2}


def test_rank_rounds_hold_listed_nodes_only(spark, monkeypatch):
    nodes, edges = _few_listed(spark)
    held, cut = [], graph.cut_lineage

    def stored(df):
        out = cut(df)
        if "_previous" in df.columns:
            held.append(out.count())
        return out

    monkeypatch.setattr(graph, "cut_lineage", stored)
    ranks = {r["id"]: r["rank_score"] for r in link_rank(nodes, edges).collect()}
    assert held and max(held) == 3
    expected = _solve_rank(list(range(1, 401)), edges.collect())
    assert ranks.keys() == expected.keys()
    assert all(abs(ranks[n] - expected[n]) < 1e-9 for n in ranks)
