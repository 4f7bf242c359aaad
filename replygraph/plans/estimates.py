"""Approximate reports from sketches, for interaction tables too large to count exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replygraph.operators import sketches as sk
from replygraph.operators.ranking import top_k
from replygraph.sources.tables import read_interactions

# Misra-Gries counters per partition: estimates are within 1/2001 of all rows.
HEAVY_HITTER_COUNTERS = 2000


def approx_distinct_askers_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of different users each user answered (small counts exact)."""
    return sk.approx_distinct_targets(read_interactions(spark, data_dir), "answer")


def approx_node_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per layer and overall, from merged HLL sketches."""
    return sk.approx_node_count(read_interactions(spark, data_dir))


def approx_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ordered pairs per layer."""
    return sk.approx_distinct_pairs(read_interactions(spark, data_dir))


def approx_top_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five users by in-degree from one bounded-memory heavy-hitter pass."""
    keys = read_interactions(spark, data_dir).select(F.col("to_node").alias("key"))
    hitters = sk.heavy_hitters(keys, HEAVY_HITTER_COUNTERS)
    best = hitters.select(F.col("key").alias("node"), F.col("count").alias("in_degree"))
    return top_k(best, "in_degree", 5)


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate out-degree quantiles 0.5, 0.9, 0.99 and the exact maximum."""
    return sk.degree_quantiles(read_interactions(spark, data_dir))
