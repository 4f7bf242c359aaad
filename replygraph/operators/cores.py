"""Core numbers: how deep each user sits in groups whose members all know many of each other.

Each user starts with the number of neighbours. Round by round, this falls to the largest k for which k
neighbours have at least k themselves, until nothing changes; what remains is the core number
(Montresor et al., "Distributed k-Core Decomposition", 2013). Neighbours' values are counted before they are
ordered, so a user with m links in the graph around them has at most about 2 * sqrt(m) different ones to order, however many neighbours.

A value can only fall after a neighbour's has fallen below it. Once few values fall in a round, only users with such a neighbour are looked at again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replygraph.operators.edges import graph_nodes
from replygraph.operators.iteration import discard, materialize_observed
from replygraph.operators.skew import Salted, salt_edges
from replygraph.operators.summary import adjacency, to_undirected
from replygraph.runtime import broadcast_row_limit


def _shaken(links: Salted, state: DataFrame, n_fallen: int) -> DataFrame | None:
    """``dst`` of all whose value may fall next, as a neighbour's fell below it; None if too many to broadcast."""
    limit = broadcast_row_limit(state.sparkSession)
    if n_fallen > limit:
        return None
    fallen = state.where("core < before").select(F.col("node").alias("src"), "core", "before")
    reached = links.edges.join(F.broadcast(fallen), "src").groupBy(F.col("dst").alias("node")).agg(
        F.min("core").alias("low"), F.max("before").alias("high"))
    shaken, size = materialize_observed(
        state.select("node", "core").join(reached, "node").where("low < core and core <= high").select(F.col("node").alias("dst")),
        n=F.count(F.lit(1)))
    if size["n"] <= limit:
        return shaken
    discard(shaken)
    return None


def core_numbers(edges: DataFrame) -> DataFrame:
    """``node, core`` of every non-null id at either end of a row; 0 without neighbours.

    ``core`` is the largest k for which some group holds the user and everyone in it has k neighbours
    inside. Direction, repeats and self-loops don't matter, and rows with a null end link nobody.
    """
    links = salt_edges(adjacency(to_undirected(edges)), key="src", spread_by="dst")
    try:
        degrees = links.edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("core"))
        state, size = materialize_observed(degrees, fallen=F.count(F.lit(1)))
        shaken = None
        while size["fallen"]:
            known = links.spread(state.select(F.col("node").alias("src"), "core"), "src")
            looked_at = links.edges if shaken is None else links.edges.join(F.broadcast(shaken), "dst", "left_semi")
            near = looked_at.join(known, ["src", "salt"]).groupBy(F.col("dst").alias("node"), F.col("core").alias("k")).agg(F.count(F.lit(1)).alias("n"))
            at_least = F.sum("n").over(Window.partitionBy("node").orderBy(F.desc("k")))
            held = near.select("node", F.least("k", at_least).alias("k")).groupBy("node").agg(F.max("k").alias("k"))
            previous = state
            state, size = materialize_observed(
                state.select("node", F.col("core").alias("before")).join(held, "node", "left").select(
                    "node", F.least("k", "before").alias("core"), "before"),
                fallen=F.count_if(F.col("core") < F.col("before")))
            discard(previous)
            if shaken is not None:
                discard(shaken)
            shaken = _shaken(links, state, size["fallen"]) if size["fallen"] else None
    finally:
        links.unpersist()
    return graph_nodes(edges).join(state, "node", "left").select("node", F.coalesce("core", F.lit(0)).cast("int").alias("core"))
