"""Activity and degree measures of an interaction graph.

Degrees are raw row counts: repeated rows, parallel edges and self-loops all
count, and a null endpoint forms its own group. Every aggregation here is
partial-aggregated map side, so a hot user (one actor in a tenth of all rows)
costs one row per partition in the shuffle, not one row per interaction.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replygraph.operators.edges import ANSWER, COMMENT_ON_QUESTION, both_ends, complete_edges, drop_self_loops, layer
from replygraph.operators.skew import join_split


def out_degree(edges: DataFrame, edge_type: str | None = None, name: str = "out_degree") -> DataFrame:
    """Rows per ``from_node``: ``node, <name>``."""
    return (
        layer(edges, edge_type)
        .groupBy(F.col("from_node").alias("node"))
        .agg(F.count(F.lit(1)).alias(name))
    )


def in_degree(edges: DataFrame, edge_type: str | None = None, name: str = "in_degree") -> DataFrame:
    """Rows per ``to_node``: ``node, <name>``."""
    return (
        layer(edges, edge_type)
        .groupBy(F.col("to_node").alias("node"))
        .agg(F.count(F.lit(1)).alias(name))
    )


def distinct_targets(edges: DataFrame, edge_type: str | None = ANSWER) -> DataFrame:
    """Different non-null ``to_node`` values per ``from_node``: ``node, n_targets``.

    Spark plans the distinct count as two aggregations (by actor and target,
    then by actor), both partial, so no single actor's targets are gathered
    in one place.
    """
    return (
        layer(edges, edge_type)
        .groupBy(F.col("from_node").alias("node"))
        .agg(F.count_distinct("to_node").alias("n_targets"))
    )


def pair_counts(edges: DataFrame, edge_type: str | None = ANSWER, mutual: bool = False) -> DataFrame:
    """Rows per ordered pair of different users: ``from_node, to_node, n_edges``.

    With ``mutual=True``: one row per unordered pair with rows in both
    directions, ``from_node < to_node``, and ``n_edges`` counting both
    directions. Both forms are a single partial aggregation.
    """
    rows = drop_self_loops(layer(edges, edge_type))
    if not mutual:
        return rows.groupBy("from_node", "to_node").agg(F.count(F.lit(1)).alias("n_edges"))
    forward = (F.col("from_node") < F.col("to_node")).cast("int")
    grouped = rows.groupBy(
        F.least("from_node", "to_node").alias("from_node"),
        F.greatest("from_node", "to_node").alias("to_node"),
    ).agg(
        F.count(F.lit(1)).alias("n_edges"),
        F.max(forward).alias("_fwd"),
        F.min(forward).alias("_bwd"),
    )
    return grouped.where((F.col("_fwd") == 1) & (F.col("_bwd") == 0)).select("from_node", "to_node", "n_edges")


def targets_without(edges: DataFrame, edge_type: str = COMMENT_ON_QUESTION, other: str = ANSWER) -> DataFrame:
    """One row per ``edge_type`` row whose ``to_node`` receives no ``other`` row: ``node``.

    The excluding side is reduced to its distinct targets before the anti
    join, and a hot target's rows are split. A null target matches nothing and is kept.
    """
    kept = layer(edges, edge_type).select("from_node", "to_node")
    excluded = layer(edges, other).select("to_node").distinct()
    return join_split(kept, excluded, "to_node", spread_by="from_node", how="left_anti").select(F.col("to_node").alias("node"))


def unanswered_users(edges: DataFrame) -> DataFrame:
    """Distinct users with question comments and no answers: ``node`` (null may be one)."""
    asked = layer(edges, COMMENT_ON_QUESTION).select(F.col("to_node").alias("node")).distinct()
    answered = layer(edges, ANSWER).select(F.col("to_node").alias("_x")).distinct()
    return asked.join(answered, asked.node == answered._x, "left_anti")


def unanswered_user_count(edges: DataFrame) -> DataFrame:
    """Number of such users, a null target counting as one: ``n_rows``."""
    return unanswered_users(edges).agg(F.count(F.lit(1)).alias("n_rows"))


def layer_degree_profile(edges: DataFrame) -> DataFrame:
    """Per non-null user: in- and out-degree per layer and overall.

    One scan yields each row twice (actor and target); one grouping by user
    sums the six indicator columns.
    """
    short = {"answer": "answer", "comment-on-question": "cq", "comment-on-answer": "ca"}
    ends = both_ends(edges, "edge_type").where(F.col("node").isNotNull())
    names, cols = [], []
    for d, flag in (("out", 1), ("in", 0)):
        for label, s in short.items():
            names.append(f"{d}_{s}")
            cols.append(F.sum(((F.col("acting") == flag) & (F.col("edge_type") == label)).cast("long"))
                        .alias(f"{d}_{s}"))
    summed = ends.groupBy("node").agg(*cols)
    return summed.withColumn("degree", reduce(lambda a, b: a + b, [F.col(n) for n in names]))


def reciprocal_pairs_by_layer(edges: DataFrame) -> DataFrame:
    """Per layer: distinct unordered pairs of different users, and how many go both ways."""
    rows = drop_self_loops(edges)
    forward = (F.col("from_node") < F.col("to_node")).cast("int")
    pairs = rows.groupBy(
        "edge_type",
        F.least("from_node", "to_node").alias("a"),
        F.greatest("from_node", "to_node").alias("b"),
    ).agg(F.max(forward).alias("_fwd"), F.min(forward).alias("_bwd"))
    both_ways = ((F.col("_fwd") == 1) & (F.col("_bwd") == 0)).cast("long")
    counts = pairs.groupBy("edge_type").agg(F.count(F.lit(1)).alias("n_pairs"), F.sum(both_ways).alias("n_reciprocal"))
    # A layer without such pairs still has its row.
    return edges.select("edge_type").distinct().join(counts, "edge_type", "left").na.fill(0, ["n_pairs", "n_reciprocal"])


def graph_shape_by_layer(edges: DataFrame) -> DataFrame:
    """Per layer: rows, rows with a null endpoint, and over complete rows the
    distinct nodes and ordered pairs, self-loops, the largest pair multiplicity
    and the exact repeats (rows minus distinct full rows)."""
    null_end = (F.col("from_node").isNull() | F.col("to_node").isNull()).cast("long")
    totals = edges.groupBy("edge_type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(null_end).alias("n_null_endpoint")
    )
    full = complete_edges(edges).groupBy("edge_type", "from_node", "to_node", "ts").agg(
        F.count(F.lit(1)).alias("copies")
    )
    pairs = full.groupBy("edge_type", "from_node", "to_node").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    loop = (F.col("from_node") == F.col("to_node")).cast("long")
    per_layer = pairs.groupBy("edge_type").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.sum(F.col("rows") * loop).alias("n_self_loops"),
        F.max("rows").alias("max_multiplicity"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("n_exact_repeats"),
    )
    ends = pairs.select("edge_type", F.col("from_node").alias("node")).unionByName(
        pairs.select("edge_type", F.col("to_node").alias("node"))
    )
    nodes = ends.distinct().groupBy("edge_type").agg(F.count(F.lit(1)).alias("n_nodes"))
    zero = F.lit(0).cast("long")
    out = totals.join(per_layer, "edge_type", "left").join(nodes, "edge_type", "left")
    return out.select(
        "edge_type",
        "n_rows",
        "n_null_endpoint",
        F.coalesce("n_nodes", zero).alias("n_nodes"),
        F.coalesce("n_pairs", zero).alias("n_pairs"),
        F.coalesce("n_self_loops", zero).alias("n_self_loops"),
        F.coalesce("max_multiplicity", zero).alias("max_multiplicity"),
        F.coalesce("n_exact_repeats", zero).alias("n_exact_repeats"),
    )
