"""Basic edge-table operators: layers, endpoints, self-loops, unions and counts.

An edge table has ``from_node`` and ``to_node`` (bigint, nullable) and usually
``edge_type`` and ``ts``. Parallel edges and self-loops are kept unless an
operator says otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANSWER = "answer"
COMMENT_ON_QUESTION = "comment-on-question"
COMMENT_ON_ANSWER = "comment-on-answer"
LAYERS = (ANSWER, COMMENT_ON_QUESTION, COMMENT_ON_ANSWER)


def layer(edges: DataFrame, edge_type: str | None) -> DataFrame:
    """Rows of one layer (``edge_type`` equal to the label); all rows when None."""
    return edges if edge_type is None else edges.where(F.col("edge_type") == edge_type)


def tag_edges(edges: DataFrame, edge_type: str) -> DataFrame:
    """Label every row of an untyped edge table with its interaction type."""
    return edges.withColumn("edge_type", F.lit(edge_type))


def endpoints(edges: DataFrame, side: str) -> DataFrame:
    """One endpoint column renamed ``node``, duplicates kept."""
    return edges.select(F.col(side).alias("node"))


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Rows whose endpoints are both non-null and different, all columns unchanged."""
    return edges.where(F.col("from_node") != F.col("to_node"))


def union_layers(*layers: DataFrame) -> DataFrame:
    """Bag union of layers by column name; nothing is deduplicated."""
    return reduce(DataFrame.unionByName, layers)


def distinct_nodes(nodes: DataFrame) -> DataFrame:
    """Distinct values of a ``node`` column; a null is one value."""
    return nodes.select("node").distinct()


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows: ``n_rows``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def both_ends(edges: DataFrame, *keep_cols: str) -> DataFrame:
    """Two rows per edge row from a single scan: ``node, acting`` (1 for ``from_node``,
    0 for ``to_node``) plus ``keep_cols``."""
    kept = [F.col(c).alias(c) for c in keep_cols]
    return edges.select(F.inline(F.array(
        F.struct(F.col("from_node").alias("node"), F.lit(1).alias("acting"), *kept),
        F.struct(F.col("to_node").alias("node"), F.lit(0).alias("acting"), *kept),
    )))


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Distinct non-null ids at either end of any row: ``node``."""
    return both_ends(edges).where(F.col("node").isNotNull()).select("node").distinct()


def complete_edges(edges: DataFrame) -> DataFrame:
    """Rows with both endpoints non-null."""
    return edges.where(F.col("from_node").isNotNull() & F.col("to_node").isNotNull())


def self_loops(edges: DataFrame) -> DataFrame:
    """Rows whose two non-null endpoints are equal."""
    return edges.where(F.col("from_node") == F.col("to_node"))


def self_loop_counts(edges: DataFrame) -> DataFrame:
    """Self-loop rows per user and layer: ``node, edge_type, n_self_loops``."""
    return (
        self_loops(edges)
        .groupBy(F.col("from_node").alias("node"), "edge_type")
        .agg(F.count(F.lit(1)).alias("n_self_loops"))
    )
