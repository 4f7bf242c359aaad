"""Tables in folders, overflowing counts, flat degrees, near-equal ranks and layers without pairs."""

from __future__ import annotations

import datetime as dt

import pytest

from replygraph.operators import activity, pagerank, sketches, traversal
from replygraph.plans import streams
from replygraph.sources.lines import line_quality

EDGES = "from_node bigint, to_node bigint, edge_type string, ts timestamp"
TIME = dt.datetime(2024, 1, 1)


def _edges(spark, pairs, edge_type="answer"):
    return spark.createDataFrame([(a, b, edge_type, TIME) for a, b in pairs], EDGES)


def test_streams_read_folder_tables_and_go_on_later(spark, tmp_path):
    table = str(tmp_path / "interactions.parquet")
    _edges(spark, [(1, 2), (3, 2), (4, 5)]).repartition(3).write.parquet(table)
    _edges(spark, [(9, 9)]).write.parquet(str(tmp_path / "interactions_backup.parquet"))
    assert {tuple(r) for r in streams.stream_running_in_degree(spark, str(tmp_path)).collect()} == {(2, 2), (5, 1)}
    _edges(spark, [(7, 5)]).write.mode("append").parquet(table)
    assert {tuple(r) for r in streams.stream_running_in_degree(spark, str(tmp_path)).collect()} == {(2, 2), (5, 2)}


def test_overflow_fails_even_beside_a_countable_path(spark):
    # Three steps of 2^22 parallel edges give 2^66 paths to node 4, which node 9 reaches by one.
    weighted = spark.createDataFrame([(3, 4, 2**22, 0), (9, 4, 1, 0)], "from_node bigint, to_node bigint, mult bigint, salt int")
    frontier = spark.createDataFrame([(3, 2**44), (9, 1)], "node bigint, paths bigint")
    salted = traversal.Salted(weighted, None, 0, "from_node", (), 1)
    assert [tuple(r) for r in traversal.expand_large(frontier, salted).collect()] == [(4, None)]


def test_flat_degrees_still_have_a_top(spark):
    keys = spark.createDataFrame([(2**53 + k,) for k in range(1, 4002, 2)] + [(None,)], "key bigint").coalesce(1)
    found = [r.key for r in sketches.heavy_hitters(keys, 100).collect()]
    assert len(found) >= 5 and all(k > 2**53 and k % 2 for k in found)


def test_ranks_are_exact_on_a_layered_graph(spark):
    edges = _edges(spark, [(0, 1)] + [(1, k) for k in range(2, 502)] + [(k, 999) for k in range(2, 502)])
    ranks = {r.node: r["rank"] for r in pagerank.pagerank_converged(edges).collect()}
    hub = 0.15 + 0.85 * 0.15
    middle = 0.15 + 0.85 * hub / 500
    assert ranks[1] == pytest.approx(hub, rel=1e-6)
    assert ranks[999] == pytest.approx(0.15 + 0.85 * 500 * middle, rel=1e-6)
    with pytest.raises(RuntimeError):
        pagerank.pagerank_converged(edges, max_iter=1)


def test_ranks_settle_in_few_rounds(spark):
    # What node 3 adds goes round between 1 and 2, losing 15 % a round: about 90 plain rounds.
    ranks = {r.node: r["rank"] for r in pagerank.pagerank_converged(_edges(spark, [(1, 2), (2, 1), (3, 1)]), max_iter=15).collect()}
    first = (0.15 + 0.85 * 0.15 + 0.85 * 0.15) / (1 - 0.85**2)
    assert ranks == pytest.approx({1: first, 2: 0.15 + 0.85 * first, 3: 0.15}, rel=1e-6)


def test_only_ranks_equal_up_to_rounding_tie(spark):
    ranks = spark.createDataFrame([(1, 1.0), (2, 1.0 + 4e-9), (3, 0.5), (4, 0.5 * (1 + 1e-12))], "node bigint, rank double")
    assert [r.node for r in pagerank.top_ranked(ranks, 3).orderBy("position").collect()] == [2, 1, 3]


def test_layers_without_pairs_have_rows(spark):
    edges = _edges(spark, [(1, 1)]).union(_edges(spark, [(None, 2)], "comment-on-answer"))
    assert {tuple(r) for r in activity.reciprocal_pairs_by_layer(edges).collect()} == {("answer", 0, 0), ("comment-on-answer", 0, 0)}
    assert {tuple(r) for r in sketches.approx_distinct_pairs(edges).collect()} == {("answer", 1), ("comment-on-answer", 0)}
    empty = spark.createDataFrame([], "source string, edge_type string, value string")
    assert [r.n_lines for r in line_quality(empty).collect()] == [0, 0, 0]
