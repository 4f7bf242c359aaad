"""Approximate jobs checked against exact answers within their stated error bounds."""

from __future__ import annotations

import collections

import pytest

from helpers import duck
from replygraph.plans import estimates, ranking


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, spark):
    import os

    from conftest import data_root

    return os.path.join(data_root(), request.param)


def test_distinct_askers_within_bounds(spark, data):
    con = duck(data)
    exact = dict(con.execute("SELECT from_node, count(DISTINCT to_node) FROM interactions "
                             "WHERE edge_type = 'answer' GROUP BY 1").fetchall())
    got = {r.node: r.n_targets for r in estimates.approx_distinct_askers_per_user(spark, data).collect()}
    assert set(got) == set(exact)
    close = 0
    for node, true in exact.items():
        if true <= 10:
            assert got[node] == true, node
        close += abs(got[node] - true) <= 0.05 * true
    assert close >= 0.95 * len(exact)


def test_node_count_within_two_percent(spark, data):
    con = duck(data)
    exact = dict(con.execute("""
        SELECT scope, count(DISTINCT n) FROM (
          SELECT edge_type AS scope, from_node AS n FROM interactions UNION ALL
          SELECT edge_type, to_node FROM interactions UNION ALL
          SELECT 'all', from_node FROM interactions UNION ALL SELECT 'all', to_node FROM interactions)
        GROUP BY scope""").fetchall())
    got = {r.scope: r.n_nodes for r in estimates.approx_node_count(spark, data).collect()}
    assert set(got) == set(exact)
    for scope, true in exact.items():
        assert abs(got[scope] - true) <= 0.02 * true, scope


def test_distinct_pairs_within_two_percent(spark, data):
    con = duck(data)
    exact = dict(con.execute("SELECT edge_type, count(*) FROM (SELECT DISTINCT edge_type, from_node, to_node "
                             "FROM interactions WHERE from_node IS NOT NULL AND to_node IS NOT NULL) GROUP BY 1")
                 .fetchall())
    got = {r.edge_type: r.n_pairs for r in estimates.approx_distinct_pairs(spark, data).collect()}
    assert set(got) == set(exact)
    for layer, true in exact.items():
        assert abs(got[layer] - true) <= 0.02 * true, layer


def test_top_in_degree_heavy_hitters(spark, data):
    con = duck(data)
    total = con.execute("SELECT count(*) FROM interactions").fetchone()[0]
    exact = dict(con.execute("SELECT to_node, count(*) FROM interactions WHERE to_node IS NOT NULL GROUP BY 1")
                 .fetchall())
    got = estimates.approx_top_in_degree(spark, data).collect()
    assert [r.rank for r in got] == [1, 2, 3, 4, 5]
    fifth = sorted(exact.values(), reverse=True)[4]
    returned = {r.node for r in got}
    for r in got:
        assert abs(r.in_degree - exact[r.node]) <= 0.001 * total
        assert exact[r.node] >= fifth - 0.002 * total
    for node, d in exact.items():
        if d > fifth + 0.002 * total:
            assert node in returned


def test_degree_quantiles_rank_error(spark, data):
    con = duck(data)
    degrees = sorted(d for (d,) in con.execute(
        "SELECT count(*) FROM interactions WHERE from_node IS NOT NULL GROUP BY from_node").fetchall())
    n = len(degrees)
    got = {r.q: r.value for r in estimates.approx_degree_quantiles(spark, data).collect()}
    assert set(got) == {0.5, 0.9, 0.99, 1.0}
    assert got[1.0] == degrees[-1]
    for q in (0.5, 0.9, 0.99):
        lo = sum(d < got[q] for d in degrees)
        hi = sum(d <= got[q] for d in degrees)
        assert lo <= (q + 0.01) * n and hi >= (q - 0.01) * n, q


def _component(adj, start):
    seen, todo = {start}, [start]
    while todo:
        x = todo.pop()
        for y in adj[x]:
            if y not in seen:
                seen.add(y)
                todo.append(y)
    return seen


def _ecc(adj, s):
    dist, frontier, d = {s}, [s], 0
    while frontier:
        nxt = [y for x in frontier for y in adj[x] if y not in dist]
        nxt = list(set(nxt))
        if not nxt:
            return d
        dist.update(nxt)
        frontier, d = nxt, d + 1
    return d


def test_approx_pagerank_within_one_percent(spark, data):
    exact = {r.node: r.rank for r in ranking.pagerank_converged(spark, data).collect()}
    got = {r.node: r.rank for r in ranking.approx_pagerank(spark, data).collect()}
    assert set(got) == set(exact)
    assert max(abs(got[k] - exact[k]) / exact[k] for k in exact) <= 0.01
