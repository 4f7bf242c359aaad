"""Tables that may be large are shuffled, not broadcast through the driver's memory."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from replygraph.llm import simhash, vector_search
from replygraph.operators import summary
from replygraph.operators.iteration import sized_broadcast
from replygraph.runtime import BROADCAST_ROWS_CONF


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fingerprint_blocks_are_shuffled(spark):
    prints = spark.range(40).select(F.xxhash64("id").alias("fp"))
    assert "Broadcast" not in plan_of(simhash.fingerprint_links(prints))


def test_component_rounds_are_shuffled(spark, monkeypatch):
    plans, run = [], summary.materialize_observed
    monkeypatch.setattr(summary, "materialize_observed", lambda df, **metrics: plans.append(plan_of(df)) or run(df, **metrics))
    path = spark.createDataFrame([(k, k + 1) for k in range(9)], "u long, v long")
    assert {r.component for r in summary.connected_components(path).collect()} == {0}
    assert len(plans) > 2 and not any("Broadcast" in p for p in plans)


def test_copies_of_queries_are_shuffled(spark):
    vectors = spark.range(50).select("id", F.array("id", F.lit(1).cast("long")).alias("vector"))
    assert "Broadcast" not in plan_of(vector_search.top_matches(vectors, F.col("id") % 5 == 0, k=3))


@pytest.mark.parametrize("n_rows, n_columns, broadcast", [(80, 2, True), (101, 2, False), (80, 20, False)])
def test_counted_tables(spark, n_rows, n_columns, broadcast):
    table = spark.range(5).select("id", *[F.lit(k).alias(f"c{k}") for k in range(n_columns - 1)])
    spark.conf.set(BROADCAST_ROWS_CONF, "100")
    try:
        joined = spark.range(9).join(sized_broadcast(table, n_rows), "id")
        assert ("Broadcast" in plan_of(joined)) == broadcast
    finally:
        spark.conf.unset(BROADCAST_ROWS_CONF)
