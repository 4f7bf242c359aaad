"""The level-by-level diameter search against a plain search from every node."""

from __future__ import annotations

import random

import pytest

from replygraph.operators.summary import diameter_of_connected


def plain_diameter(links):
    near = {}
    for u, v in links:
        near.setdefault(u, set()).add(v)
        near.setdefault(v, set()).add(u)
    longest = 0
    for start in near:
        seen, level, depth = {start}, {start}, -1
        while level:
            level = {v for u in level for v in near[u]} - seen
            seen |= level
            depth += 1
        longest = max(longest, depth)
    return longest


def _tree_with_shortcuts(seed):
    rng = random.Random(seed)
    return sorted({(rng.randint(max(1, n - 6), n - 1), n) for n in range(2, 30)} | {(1, 9), (4, 15)})


@pytest.mark.parametrize("links", [
    [(n, n + 1) for n in range(1, 6)] + [(1, 6)],  # even ring: many pairs at the greatest distance
    [(n, n + 1) for n in range(1, 7)] + [(1, 7)],
    _tree_with_shortcuts(4),
], ids=["ring of 6", "ring of 7", "tree"])
def test_equals_plain_search(spark, links):
    assert diameter_of_connected(spark.createDataFrame(links, "u bigint, v bigint")) == plain_diameter(links)
