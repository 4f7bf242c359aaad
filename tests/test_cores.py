"""Core numbers against plain peeling: take away the user with the fewest neighbours, again and again."""

from __future__ import annotations

import random

import pytest

from replygraph.operators import cores
from replygraph.operators.cores import core_numbers
from replygraph.operators.skew import salt_edges


def peeled(pairs):
    near = {n: set() for p in pairs for n in p if n is not None}
    for u, v in pairs:
        if None not in (u, v) and u != v:
            near[u].add(v)
            near[v].add(u)
    out, k = {}, 0
    while near:
        node = min(near, key=lambda n: len(near[n]))
        k = max(k, len(near[node]))
        out[node] = k
        for other in near.pop(node):
            near[other].discard(node)
    return out


@pytest.mark.parametrize("hot", ["50000", "5"])
def test_equals_peeling(spark, hot):
    rng = random.Random(8)
    pairs = [(rng.randint(1, 15 * (1 + i % 5)), rng.randint(1, 75)) for i in range(300)]
    pairs += [(1, n) for n in range(200, 260)] + pairs[:20] + [(None, 3), (800, None), (801, 801), (None, None)]
    edges = spark.createDataFrame(pairs, "from_node bigint, to_node bigint")
    spark.conf.set("spark.replygraph.hotKeyRows", hot)
    try:
        found = [tuple(r) for r in core_numbers(edges).collect()]
    finally:
        spark.conf.unset("spark.replygraph.hotKeyRows")
    assert sorted(found) == sorted(peeled(pairs).items())


def test_no_links(spark):
    assert core_numbers(spark.createDataFrame([], "from_node bigint, to_node bigint")).count() == 0


def test_only_users_who_may_fall_are_looked_at_again(spark):
    # 1 fell from 5 to 2: that shakes 2, who counted on it, but neither 3, who stays below, nor 4, who was above, nor 5, who isn't linked.
    links = salt_edges(spark.createDataFrame([(1, 2), (1, 3), (1, 4), (3, 5)], "src bigint, dst bigint"), key="src", spread_by="dst")
    state = spark.createDataFrame([(1, 2, 5), (2, 4, 4), (3, 2, 2), (4, 9, 9), (5, 4, 4)], "node bigint, core bigint, before bigint")
    assert [r.dst for r in cores._shaken(links, state, 1).collect()] == [2]
    links.unpersist()


def test_many_falling_values(spark):
    rng = random.Random(5)
    pairs = [(rng.randint(1, 40), rng.randint(1, 10 * (1 + i % 4))) for i in range(120)]
    spark.conf.set("spark.replygraph.broadcastRowLimit", "8")
    try:
        found = [tuple(r) for r in core_numbers(spark.createDataFrame(pairs, "from_node bigint, to_node bigint")).collect()]
    finally:
        spark.conf.unset("spark.replygraph.broadcastRowLimit")
    assert sorted(found) == sorted(peeled(pairs).items())
