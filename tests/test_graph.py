"""Remix chains, creator components and PageRank against brute force on made-up graphs."""

from __future__ import annotations

import numpy as np
import pytest

from blocklens.operators.graph import connected_components, pagerank, trace_roots


def test_trace_roots(spark):
    # 1 original; 2->1; 3->2; 4->3 (depth 3); 5->null; 6->5 unknown; 7->99 dangling;
    # 8->9->8 cycle; 10->8 leads into a cycle; 11 null original.
    links = [(1, 1), (2, 1), (3, 2), (4, 3), (5, None), (6, 5), (7, 99), (8, 9), (9, 8), (10, 8), (11, None)]
    df = spark.createDataFrame(links, "_id long, original long")
    got = {r._id: (r.root_id, r.depth, r.status) for r in trace_roots(df).collect()}
    assert got == {
        1: (1, 0, "original"), 2: (1, 1, "remix"), 3: (1, 2, "remix"), 4: (1, 3, "remix"),
        5: (None, None, "unknown"), 6: (None, None, "unknown"), 7: (None, None, "dangling"),
        8: (None, None, "cycle"), 9: (None, None, "cycle"), 10: (None, None, "cycle"), 11: (None, None, "unknown"),
    }


def test_long_chain(spark):
    n = 300
    links = [(0, 0)] + [(i, i - 1) for i in range(1, n)]
    got = {r._id: r.depth for r in trace_roots(spark.createDataFrame(links, "_id long, original long")).collect()}
    assert all(got[i] == i for i in range(n))


def union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("seed", [1, 2])
def test_components(spark, seed):
    rng = np.random.default_rng(seed)
    names = [f"c{i:03d}" for i in range(80)]
    edges = [(names[a], names[b]) for a, b in rng.integers(0, 80, size=(70, 2)) if a != b]
    edges += [("c000", "c001")] * 3  # repeated edges count once
    got = {r.creator if hasattr(r, "creator") else r.node: (r.component, r.size) for r in connected_components(spark.createDataFrame(edges, "a string, b string")).collect()}
    nodes = sorted({x for e in edges for x in e})
    roots = union_find(edges, nodes)
    comp_min = {}
    for n, r in roots.items():
        comp_min[r] = min(comp_min.get(r, n), n)
    sizes = {}
    for n, r in roots.items():
        sizes[r] = sizes.get(r, 0) + 1
    assert got == {n: (comp_min[roots[n]], sizes[roots[n]]) for n in nodes}


def test_pagerank(spark):
    edges = [("a", "b", 2), ("b", "c", 1), ("c", "a", 1), ("d", "a", 1), ("a", "e", 1)]  # e has no out-edges
    got = {r.node: r.score for r in pagerank(spark.createDataFrame(edges, "src string, dst string, w long")).collect()}
    nodes = sorted(got)
    idx = {n: i for i, n in enumerate(nodes)}
    m, w = np.zeros((5, 5)), np.zeros(5)
    for s, d, c in edges:
        m[idx[d], idx[s]] += c
        w[idx[s]] += c
    p = np.where(w > 0, m / np.where(w > 0, w, 1), 0)
    s = np.full(5, 0.2)
    for _ in range(1000):
        s = 0.15 / 5 + 0.85 * (p @ s + s[w == 0].sum() / 5)
    assert sum(got.values()) == pytest.approx(1.0)
    for n in nodes:
        assert got[n] == pytest.approx(s[idx[n]], rel=1e-6)


def test_loops_never_return_unfinished_results(spark):
    chain = spark.createDataFrame([(0, 0)] + [(i, i - 1) for i in range(1, 60)], "_id long, original long")
    with pytest.raises(RuntimeError):
        trace_roots(chain, max_rounds=2)
    edges = chain.selectExpr("_id as a", "original as b")
    with pytest.raises(RuntimeError):
        connected_components(edges, max_rounds=1)
    with pytest.raises(RuntimeError):
        pagerank(chain.selectExpr("_id as src", "original as dst", "1.0 as w"), max_iter=1)
    assert connected_components(edges.limit(0)).count() == 0
