"""Strong components and the bow tie against plain reachability."""

from __future__ import annotations

import random

import pytest

from replygraph.operators import strong


def _reach(pairs, start):
    after = {}
    for u, v in pairs:
        after.setdefault(u, set()).add(v)
    seen, todo = set(start), list(start)
    while todo:
        for v in after.get(todo.pop(), ()):
            if v not in seen:
                seen.add(v)
                todo.append(v)
    return seen


def plain_bow_tie(pairs):
    """``node: (component, size, part)`` by searching from every node."""
    nodes = {n for p in pairs for n in p if n is not None}
    pairs = {p for p in pairs if None not in p}
    back = {(v, u) for u, v in pairs}
    ahead = {n: _reach(pairs, [n]) for n in nodes}
    groups = {n: {m for m in ahead[n] if n in ahead[m]} for n in nodes}
    core = max(groups.values(), key=lambda g: (len(g), -min(g)))
    into, out, side = _reach(back, core), _reach(pairs, core), _reach(pairs | back, core)
    part = lambda n: next((name for name, g in (("core", core), ("in", into), ("out", out), ("side", side)) if n in g), "apart")
    return {n: (min(groups[n]), len(groups[n]), part(n)) for n in nodes}


def _edges(spark, layers):
    rows = [(u, v, name) for name, pairs in layers.items() for u, v in pairs]
    return spark.createDataFrame(rows, "from_node bigint, to_node bigint, edge_type string")


def _found(df):
    out = {}
    for r in df.collect():
        assert r.node not in out.setdefault(r.edge_type, {})
        out[r.edge_type][r.node] = (r.component, r.size, r.part)
    return out


@pytest.fixture
def layers():
    rng = random.Random(3)
    sparse = [(rng.randint(1, 60), rng.randint(1, 60)) for _ in range(75)]
    rings = [(10 * g + i, 10 * g + (i + 1) % 4) for g in range(5) for i in range(4)] + [(3, 10), (11, 20), (40, 20)]
    return {
        "answer": sparse + sparse[:9] + [(None, 7), (900, None), (901, 901), (None, None)],
        "comment-on-question": rings + [(100 - i, 99 - i) for i in range(12)],  # equal rings, and a chain without a cycle
        "comment-on-answer": [(-(2**63), 5), (5, -(2**63)), (6, 2**63 - 1)],
    }


@pytest.mark.parametrize("limit", ["2000000", "0"])
def test_equals_plain_reachability(spark, layers, limit):
    spark.conf.set("spark.replygraph.broadcastRowLimit", limit)
    spark.conf.set("spark.replygraph.hotKeyRows", "3")
    try:
        found = _found(strong.bow_tie(_edges(spark, layers), ("edge_type",)))
    finally:
        spark.conf.unset("spark.replygraph.broadcastRowLimit")
        spark.conf.unset("spark.replygraph.hotKeyRows")
    assert found == {name: plain_bow_tie(pairs) for name, pairs in layers.items()}


def test_no_links(spark):
    assert strong.bow_tie(_edges(spark, {}), ("edge_type",)).count() == 0
    assert [tuple(r) for r in strong.strong_components(_edges(spark, {"answer": [(4, 4), (None, 4)]})).collect()] == [(4, 4, 1)]
