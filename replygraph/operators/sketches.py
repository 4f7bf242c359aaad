"""Approximate answers from mergeable sketches, for layers too large to count exactly.

* Distinct counts use DataSketches HLL (``hll_sketch_agg``). Its sketches start
  as short coupon lists and only grow with the cardinality, so a sketch per
  user stays cheap for the many small users, and per-layer sketches merge with
  ``hll_union_agg`` into the whole-graph figure without a second scan.
* Heavy hitters use Misra-Gries summaries (Agarwal et al., "Mergeable
  Summaries", PODS 2012): each partition keeps at most ``k`` counters over
  Arrow batches, and the partition summaries are summed. Every estimate is a
  lower bound within ``T / (k + 1)`` of the exact count, T being the rows.
* Quantiles use ``percentile_approx`` (Greenwald-Khanna style, relative rank
  error ``1 / accuracy``) over exact per-user degrees.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replygraph.operators.activity import out_degree

# log2 of HLL buckets: 2^16 buckets give about 0.4% standard error.
LG_K_COUNT = 16
# Per-user sketches are smaller: 2^12 buckets, about 1.6% standard error.
LG_K_PER_USER = 12
# Users whose sketch estimate is at most this are recounted exactly.
EXACT_BELOW = 64
# Heavy-hitter summaries name this many ids even where all are equally frequent.
LEAST_KEPT = 10


def approx_distinct_targets(edges: DataFrame, edge_type: str = "answer") -> DataFrame:
    """``node, n_targets``: estimated distinct non-null targets per actor.

    Actors whose estimate is small are recounted exactly from their own rows
    (a semi join on the small-actor set), so small counts are exact and only
    the large actors keep sketch estimates.
    """
    rows = edges.where(F.col("edge_type") == edge_type).select(F.col("from_node").alias("node"), "to_node")
    sketched = rows.groupBy("node").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("to_node", LG_K_PER_USER)).alias("estimate"))
    small = sketched.where(F.col("estimate") <= EXACT_BELOW).select("node")
    exact = rows.join(small, rows.node.eqNullSafe(small.node), "left_semi").groupBy("node").agg(
        F.count_distinct("to_node").alias("exact"))
    return sketched.join(exact, sketched.node.eqNullSafe(exact.node), "left").select(
        sketched.node, F.coalesce(exact.exact, sketched.estimate).cast("long").alias("n_targets"))


def approx_node_count(edges: DataFrame) -> DataFrame:
    """``scope, n_nodes``: distinct non-null ids per layer and for the whole graph ('all')."""
    ends = edges.select("edge_type", F.col("from_node").alias("node")).unionByName(
        edges.select("edge_type", F.col("to_node").alias("node")))
    per_layer = ends.groupBy("edge_type").agg(
        F.hll_sketch_agg("node", LG_K_COUNT).alias("sketch"))
    layers = per_layer.select(F.col("edge_type").alias("scope"), "sketch")
    whole = per_layer.agg(F.hll_union_agg("sketch").alias("sketch")).select(F.lit("all").alias("scope"), "sketch")
    return layers.unionByName(whole).select("scope", F.hll_sketch_estimate("sketch").cast("long").alias("n_nodes"))


def approx_distinct_pairs(edges: DataFrame) -> DataFrame:
    """``edge_type, n_pairs``: estimated distinct ordered pairs with both ends non-null."""
    pair = F.when(F.col("from_node").isNotNull() & F.col("to_node").isNotNull(), F.xxhash64("from_node", "to_node"))
    return edges.groupBy("edge_type").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(pair, LG_K_COUNT))
        .cast("long").alias("n_pairs"))


def _misra_gries(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            seen = batch["key"].value_counts()
            counts = counts.add(seen, fill_value=0).astype("int64")
            if len(counts) > k:
                # Subtract the (k+1)-th largest count and drop what falls to zero.
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = (counts - cut).clip(lower=0).nlargest(max(LEAST_KEPT, int((counts > cut).sum())))
        yield pd.DataFrame({"key": counts.index.astype("int64"), "count": counts.values.astype("int64")})

    return summarise


def heavy_hitters(keys: DataFrame, k: int) -> DataFrame:
    """``key, count``: Misra-Gries lower-bound counts of the non-null values of ``key``.

    Each estimate is within ``T / (k + 1)`` below the exact count (T the
    non-null rows); any value more frequent than that is present.
    """
    partial = keys.select(F.col("key").cast("long").alias("key")).where("key is not null").mapInPandas(
        _misra_gries(k), "key long, count long")
    return partial.groupBy("key").agg(F.sum("count").alias("count"))


def degree_quantiles(edges: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """``q, value``: approximate out-degree quantiles over non-null actors, and the exact
    maximum as ``q = 1.0``."""
    degrees = out_degree(edges).where(F.col("node").isNotNull())
    approx = degrees.agg(F.percentile_approx("out_degree", list(qs), accuracy).alias("v"), F.max("out_degree").alias("m"))
    rows = [F.struct(F.lit(float(q)).alias("q"), F.col("v")[i].cast("long").alias("value")) for i, q in enumerate(qs)]
    rows.append(F.struct(F.lit(1.0).alias("q"), F.col("m").cast("long").alias("value")))
    return approx.select(F.explode(F.array(*rows)).alias("r")).select("r.q", "r.value")

