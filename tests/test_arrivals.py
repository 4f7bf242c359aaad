"""Spreading forward in time against a replay of all rows in order of time."""

from __future__ import annotations

import itertools
import random
import re
from datetime import datetime, timedelta

import pytest

from replygraph.operators import arrivals
from replygraph.runtime import BROADCAST_ROWS_CONF


def replay(rows, origins):
    """Earliest arrivals by going through the rows once, all rows of one moment together."""
    out = []
    for set_id in {s for s, _ in origins}:
        held = {n: None for s, n in origins if s == set_id and n is not None}
        usable = sorted((r for r in rows if None not in r[:2]), key=lambda r: r[3])
        for ts, same in itertools.groupby(usable, key=lambda r: r[3]):
            for v in {v for u, v, *_ in same if u in held} - held.keys():
                held[v] = ts
        out += [(set_id, n, t) for n, t in held.items()]
    return sorted(out, key=str)


@pytest.mark.parametrize("at_once", [2, 32])
def test_equals_a_replay(spark, monkeypatch, at_once):
    monkeypatch.setattr(arrivals, "SETS_AT_ONCE", at_once)
    rng = random.Random(5)
    moments = [datetime(2024, 1, 1) + timedelta(hours=h) for h in range(60)]
    rows = [(rng.randint(1, 40), rng.randint(1, 40), "answer", rng.choice(moments)) for _ in range(130)]
    rows += rows[:20] + [(None, 3, "answer", moments[0]), (2, None, "answer", moments[0])]
    # A chain on which every step is later than the one before, and the same backwards.
    rows += [(100 + k, 101 + k, "answer", moments[k]) for k in range(8)] + [(200 + k, 201 + k, "answer", moments[20 - k]) for k in range(8)]
    origins = [(1, 2), (1, 2), (2, 5), (2, 6), (3, 999), (4, 100), (4, 200)]
    edges = spark.createDataFrame(rows, "from_node bigint, to_node bigint, edge_type string, ts timestamp")
    found = arrivals.earliest_arrivals(edges, spark.createDataFrame(origins, "set_id bigint, node bigint"))
    assert sorted((tuple(r) for r in found.collect()), key=str) == replay(rows, origins)


def test_edges_are_not_moved_again_in_each_round(spark, monkeypatch):
    plans, run = [], arrivals.materialize_observed
    monkeypatch.setattr(arrivals, "materialize_observed",
                        lambda df, **metrics: plans.append(df._jdf.queryExecution().executedPlan().toString()) or run(df, **metrics))
    rows = [(k, k + 1, "answer", datetime(2024, 1, 1) + timedelta(hours=k)) for k in range(5)]
    edges = spark.createDataFrame(rows, "from_node bigint, to_node bigint, edge_type string, ts timestamp")
    spark.conf.set(BROADCAST_ROWS_CONF, "0")
    try:
        found = arrivals.earliest_arrivals(edges, spark.createDataFrame([(1, 0)], "set_id bigint, node bigint"))
        assert sorted((tuple(r) for r in found.collect()), key=str) == replay(rows, [(1, 0)])
    finally:
        spark.conf.unset(BROADCAST_ROWS_CONF)
    rounds = [re.findall(r"Exchange hashpartitioning\(from_node.*ENSURE_REQUIREMENTS", p) for p in plans[2:]]  # the first round deals them out
    assert len(rounds) > 3 and all(len(moved) == 1 for moved in rounds)


def test_no_origins_and_no_edges(spark):
    edges = spark.createDataFrame([], "from_node bigint, to_node bigint, edge_type string, ts timestamp")
    none = spark.createDataFrame([], "set_id bigint, node bigint")
    assert arrivals.earliest_arrivals(edges, none).count() == 0
    assert [tuple(r) for r in arrivals.earliest_arrivals(edges, none.sparkSession.sql("SELECT 1L AS set_id, 2L AS node")).collect()] == [(1, 2, None)]
