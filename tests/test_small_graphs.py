"""Hand-sized graphs that separate each semantic rule from its textbook alternative."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from replygraph.operators import activity as act
from replygraph.operators import pagerank as pr
from replygraph.operators import summary as sm
from replygraph.operators import traversal as tr
from replygraph.operators.edges import COMMENT_ON_QUESTION, graph_nodes, layer, union_layers
from replygraph.runtime import BROADCAST_ROWS_CONF

ANSWERS = "1-2 1-2 1-2 2-1 1-3 3-3 4-2 4-3 4-5"
QUESTION_COMMENTS = "1-2 1-2 1-3 2-3 2-4 2-5 3-1 3-4 3-6 3-7 3-7 4-4 4-5 4-8 9-1"
ANSWER_COMMENTS = "2-1 5-4 6-10"


def _pairs(text):
    return [tuple(int(x) for x in p.split("-")) for p in text.split()]


@pytest.fixture(scope="module")
def graph(spark):
    rows = [(a, b, "answer") for a, b in _pairs(ANSWERS)]
    rows += [(a, b, "comment-on-question") for a, b in _pairs(QUESTION_COMMENTS)]
    rows += [(a, b, "comment-on-answer") for a, b in _pairs(ANSWER_COMMENTS)]
    return spark.createDataFrame(rows, "from_node bigint, to_node bigint, edge_type string")


def _edges(spark, text):
    return spark.createDataFrame(_pairs(text), "from_node bigint, to_node bigint")


def _as_dict(df, key="node", value=None):
    value = value or [c for c in df.columns if c != key][0]
    return {r[key]: r[value] for r in df.collect()}


def test_degrees_and_activity(graph):
    assert graph.count() == 27
    assert _as_dict(act.out_degree(graph, "answer")) == {1: 4, 2: 1, 3: 1, 4: 3}
    assert _as_dict(act.distinct_targets(graph)) == {1: 2, 2: 1, 3: 1, 4: 3}
    assert _as_dict(act.in_degree(graph)) == {2: 6, 3: 5, 1: 4, 4: 4, 5: 3, 7: 2, 6: 1, 8: 1, 10: 1}
    assert _as_dict(act.out_degree(graph)) == {1: 7, 3: 6, 4: 6, 2: 5, 5: 1, 6: 1, 9: 1}
    pairs = {(r.from_node, r.to_node): r.n_edges for r in act.pair_counts(graph).collect()}
    assert pairs == {(1, 2): 3, (1, 3): 1, (2, 1): 1, (4, 2): 1, (4, 3): 1, (4, 5): 1}
    mutual = {(r.from_node, r.to_node): r.n_edges for r in act.pair_counts(graph, mutual=True).collect()}
    assert mutual == {(1, 2): 4}


def test_unanswered(graph):
    assert sorted(r.node for r in act.targets_without(graph).collect()) == [4, 4, 4, 6, 7, 7, 8]
    assert sorted(r.node for r in act.unanswered_users(graph).collect()) == [4, 6, 7, 8]
    assert act.unanswered_user_count(graph).first().n_rows == 4


def test_bfs_counts_paths(spark, graph):
    comments = layer(graph, COMMENT_ON_QUESTION)
    origins = spark.createDataFrame([(1,)], "node bigint")
    got = {(r.node, r.depth): r.paths for r in tr.bfs(comments, origins, 3).collect()}
    assert got == {(1, 0): 1, (2, 1): 2, (3, 1): 1, (4, 2): 3, (5, 2): 2, (6, 2): 1, (7, 2): 2, (8, 3): 3}
    assert tr.bfs(comments, origins, 3, as_bag=True).count() == 15


def test_bfs_boundaries(spark):
    chain = _edges(spark, " ".join(f"{i}-{i + 1}" for i in range(20)))
    origin = spark.createDataFrame([(0,)], "node bigint")
    rows = tr.bfs(chain, origin, 20).collect()
    assert len(rows) == 21 and all(r.paths == 1 for r in rows)
    assert [(r.node, r.depth) for r in tr.bfs(chain, origin, 0).collect()] == [(0, 0)]
    absent = spark.createDataFrame([(99,)], "node bigint")
    assert [(r.node, r.depth, r.paths) for r in tr.bfs(chain, absent, 3).collect()] == [(99, 0, 1)]
    twice = spark.createDataFrame([(0,), (0,)], "node bigint")
    assert all(r.paths == 2 for r in tr.bfs(chain, twice, 5).collect())


def test_bfs_null_target_reported_not_expanded(spark):
    edges = spark.createDataFrame([(1, None), (1, 2), (2, None), (2, 3)], "from_node bigint, to_node bigint")
    origin = spark.createDataFrame([(1,)], "node bigint")
    got = sorted(((r.node, r.depth, r.paths) for r in tr.bfs(edges, origin, 3).collect()), key=str)
    assert got == sorted([(1, 0, 1), (None, 1, 1), (2, 1, 1), (None, 2, 1), (3, 2, 1)], key=str)


@pytest.mark.parametrize("broadcast_rows", ["2000000", "0"])
def test_bfs_overflow_fails(spark, broadcast_rows):
    # Four steps of 2^16 parallel edges make 2^64 paths to node 4, which one path by 10 to 12 also reaches.
    steps = spark.range(4 << 16).selectExpr("id % 4 as from_node", "id % 4 + 1 as to_node")
    edges = steps.union(_edges(spark, "0-10 10-11 11-12 12-4"))
    origin = spark.createDataFrame([(0,)], "node bigint")
    spark.conf.set(BROADCAST_ROWS_CONF, broadcast_rows)
    try:
        assert {r.node: r.paths for r in tr.bfs(edges, origin, 3).collect()}[3] == 1 << 48
        with pytest.raises(tr.PathCountOverflow):
            tr.bfs(edges, origin, 4)
    finally:
        spark.conf.unset(BROADCAST_ROWS_CONF)


def test_small_frontier_leaves_edges_in_place(spark, graph):
    frontier = spark.createDataFrame([(1, 1)], "node bigint, paths bigint")
    plan = tr.expand(frontier, graph)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


LINKS = "1-2 1-2 1-3 2-3 3-1 3-4 5-6 6-1"


@pytest.mark.parametrize("rounds,keep_all,expected", [
    (1, False, {1: 0.405000, 2: 0.263333, 3: 0.376667, 4: 0.235000, 6: 0.320000}),
    (2, False, {1: 0.582083, 2: 0.379500, 3: 0.488583, 4: 0.310083}),
    (5, False, {1: 0.430162, 2: 0.388531, 3: 0.569033, 4: 0.430162}),
    (5, True, {1: 0.694440, 2: 0.522193, 3: 0.749477, 4: 0.458565, 5: 0.150000, 6: 0.277500}),
])
def test_pagerank_modes(spark, rounds, keep_all, expected):
    ranks = _as_dict(pr.pagerank(_edges(spark, LINKS), num_iter=rounds, keep_all_nodes=keep_all), value="rank")
    assert set(ranks) == set(expected)
    for node, value in expected.items():
        assert ranks[node] == pytest.approx(value, abs=1e-6)


def test_pagerank_vanishes_on_acyclic(spark):
    assert pr.pagerank(_edges(spark, "1-2 2-3"), num_iter=3).count() == 0


def test_pagerank_converged_solves_fixed_point(spark):
    ranks = _as_dict(pr.pagerank_converged(_edges(spark, LINKS)), value="rank")
    links = _pairs(LINKS)
    out = {u: sum(1 for a, _ in links if a == u) for u, _ in links}
    for v in ranks:
        rhs = 0.15 + sum(0.85 * ranks[u] / out[u] for u, w in links if w == v)
        assert ranks[v] == pytest.approx(rhs, rel=1e-6)


@pytest.mark.parametrize("text,expected", [
    ("1-2 2-3 3-4 4-5", 4),
    ("1-2 2-3 3-4 4-5 5-6 6-1", 3),
    (" ".join(f"{i}-{i + 1}" for i in range(9)), 9),
    # A star of 100 leaves with a tail: more than 64 sources per search level.
    (" ".join([f"0-{i}" for i in range(1, 101)] + ["100-200", "200-201"]), 4),
])
def test_diameter(spark, text, expected):
    und = sm.to_undirected(_edges(spark, text))
    assert sm.diameter(und).first().asDict() == {"diameter": expected, "connected": True}


def test_diameter_disconnected_or_empty(spark):
    und = sm.to_undirected(_edges(spark, "1-2 3-4"))
    assert sm.diameter(und).first().asDict() == {"diameter": None, "connected": False}
    assert sm.diameter(und.limit(0)).first().asDict() == {"diameter": None, "connected": False}


def test_components_and_eccentricity(spark):
    und = sm.to_undirected(_edges(spark, "1-2 2-3 10-11 3-3"))
    comps = {r.node: (r.component, r.size) for r in sm.component_sizes(sm.connected_components(und)).collect()}
    assert comps == {1: (1, 3), 2: (1, 3), 3: (1, 3), 10: (10, 2), 11: (10, 2)}
    ecc = _as_dict(sm.eccentricities(und, sm.undirected_nodes(und)), value="eccentricity")
    assert ecc == {1: 2, 2: 1, 3: 2, 10: 1, 11: 1}


def test_eccentricities_across_mask_blocks(spark):
    star = _edges(spark, " ".join([f"0-{i}" for i in range(1, 151)] + ["150-300"]))
    und = sm.to_undirected(star)
    ecc = _as_dict(sm.eccentricities(und, sm.undirected_nodes(und)), value="eccentricity")
    assert len(ecc) == 152
    assert ecc[0] == 2 and ecc[300] == 3 and ecc[150] == 2 and ecc[1] == 3


def test_union_keeps_everything(spark):
    a = _edges(spark, "1-2 1-2")
    assert union_layers(a, a).count() == 4
    assert union_layers(a, a).where(F.col("from_node") == 1).count() == 4


def test_clustering_of_a_triangle_with_a_tail(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, 3), (3, 4), (5, 5), (6, None)], "from_node bigint, to_node bigint")
    found = sm.clustering_coefficients(sm.to_undirected(edges), graph_nodes(edges))
    assert {tuple(r) for r in found.collect()} == {(1, 2, 1, 1.0), (2, 2, 1, 1.0), (3, 3, 1, 1 / 3), (4, 1, 0, 0.0), (5, 0, 0, 0.0), (6, 0, 0, 0.0)}
