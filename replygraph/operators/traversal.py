"""Multi-source, depth-bounded breadth-first search with shortest-path counts.

Semantics: origins sit at depth 0 (an origin listed k times starts with
``paths = k``). A node is at depth d when an edge row ``u -> v`` has ``u`` at
depth d-1 and ``v`` was not reached earlier; ``paths(v)`` sums ``paths(u)`` over
all such rows, so parallel and repeated rows multiply paths. All origins of a
search share one visited set. A null target is reported at every depth it is
reached from and never expanded. Optional ``by`` columns run independent
searches side by side (for example one per seed set) in the same jobs.

Plan: while the counted frontier is small enough to broadcast, each level joins
it to the raw edge rows where they lie, so the large edge table is never
shuffled. Only when a frontier outgrows that limit are the edge rows collapsed to
``(from_node, to_node, mult)``, salted for hot actors and persisted; the join is then
on ``(node, salt)``, so a hot actor's edges are spread over many tasks. The step is
aggregated by target (partial aggregation), anti-joined with the visited set
and written. Counts use ``try_sum``/``try_multiply``; an overflow of the
64-bit range fails the search instead of wrapping.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replygraph.operators.iteration import materialize_observed, sized_broadcast
from replygraph.operators.skew import Salted, salt_edges
from replygraph.runtime import broadcast_row_limit


class PathCountOverflow(ArithmeticError):
    """A node has more shortest paths than a signed 64-bit integer can count."""


def seed_nodes(origins: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Depth-0 frontier of a list of origins: ``[by...,] node, depth, paths``."""
    return (
        origins.where(F.col("node").isNotNull())
        .groupBy(*by, "node")
        .agg(F.count(F.lit(1)).alias("paths"))
        .select(*by, "node", F.lit(0).alias("depth"), "paths")
    )


def weighted_edges(edges: DataFrame) -> DataFrame:
    """Edge rows with a non-null source collapsed to ``from_node, to_node, mult``."""
    return (
        edges.where(F.col("from_node").isNotNull())
        .groupBy("from_node", "to_node")
        .agg(F.count(F.lit(1)).alias("mult"))
    )


def _reached(steps: DataFrame, by: tuple[str, ...], paths: Column | None) -> DataFrame:
    """Steps summed up by target; without ``paths`` only the distinct targets."""
    node = F.col("to_node").alias("node")
    if paths is None:
        return steps.select(*by, node).distinct()
    # One product that overflows makes the whole count unknown.
    return steps.groupBy(*by, node).agg(F.when(F.count(paths) == F.count(F.lit(1)), F.try_sum(paths)).alias("paths"))


def expand(frontier: DataFrame, edges: DataFrame, by: tuple[str, ...] = (), count_paths: bool = True) -> DataFrame:
    """Follow every out-edge of a small frontier: ``[by...,] node, paths`` per reached target.

    The frontier is broadcast to the raw edge rows; only what they reach is shuffled.
    """
    steps = edges.select("from_node", "to_node").join(F.broadcast(frontier), F.col("node") == F.col("from_node"))
    return _reached(steps, by, F.col("paths") if count_paths else None)


def expand_large(frontier: DataFrame, weighted: Salted, by: tuple[str, ...] = (), count_paths: bool = True) -> DataFrame:
    """The same for a frontier of any size, joined on ``(node, salt)`` to salted edges.

    The frontier's rows for hot actors are repeated per salt, so no single task
    receives a hot actor's whole edge list.
    """
    front = weighted.spread(frontier.withColumnRenamed("node", "from_node"), "from_node")
    steps = front.join(weighted.edges, ["from_node", "salt"], "inner")
    return _reached(steps, by, F.try_multiply(F.col("paths"), F.col("mult")) if count_paths else None)


def unvisited(steps: DataFrame, visited: DataFrame, by: tuple[str, ...] = (), n_visited: int | None = None) -> DataFrame:
    """Steps whose target was not reached before; a null target is always kept.

    The visited side is broadcast when its counted size ``n_visited`` allows.
    """
    v = visited.select(*[F.col(c).alias(f"_v_{c}") for c in (*by, "node")])
    if n_visited is not None:
        v = sized_broadcast(v, n_visited)
    cond = reduce(lambda a, b: a & b, [steps[c] == v[f"_v_{c}"] for c in (*by, "node")])
    return steps.join(v, cond, "left_anti")


def bfs(edges: DataFrame, origins: DataFrame, max_depth: int, by: tuple[str, ...] = (),
        as_bag: bool = False, count_paths: bool = True) -> DataFrame:
    """Breadth-first search to ``max_depth``: ``[by...,] node, depth, paths``.

    Stops early when a level adds no expandable node. With ``as_bag`` each
    ``(node, depth)`` is repeated ``paths`` times and ``paths`` is dropped.
    With ``count_paths=False`` only reachability is tracked (``paths`` is 1).
    """
    by = tuple(by)
    weighted = None
    expandable = F.count("node")
    overflowed = F.sum(F.col("paths").isNull().cast("long"))
    try:
        start = seed_nodes(origins, by)
        if not count_paths:
            start = start.withColumn("paths", F.lit(1).cast("bigint"))
        level, seen_now = materialize_observed(start, n=expandable)
        levels = [level]
        visited = [level.select(*by, "node")]
        frontier, n_frontier = level, seen_now["n"]
        n_visited = n_frontier
        for depth in range(1, max_depth + 1):
            if n_frontier == 0:
                break
            if n_frontier <= broadcast_row_limit(edges.sparkSession):
                step = expand(frontier, edges, by, count_paths)
            else:
                weighted = weighted or salt_edges(weighted_edges(edges))
                step = expand_large(frontier, weighted, by, count_paths)
            if not count_paths:
                step = step.withColumn("paths", F.lit(1).cast("bigint"))
            seen = reduce(DataFrame.unionByName, visited)
            new, stats = materialize_observed(
                unvisited(step, seen, by, n_visited).select(*by, "node", F.lit(depth).alias("depth"), "paths"),
                n=expandable, overflow=overflowed,
            )
            if stats["overflow"]:
                raise PathCountOverflow(f"shortest-path count exceeds 64 bits at depth {depth}")
            levels.append(new)
            frontier, n_frontier = new.where(F.col("node").isNotNull()), stats["n"]
            visited.append(frontier.select(*by, "node"))
            n_visited += n_frontier
        result = reduce(DataFrame.unionByName, levels)
    finally:
        if weighted:
            weighted.unpersist()
    if as_bag:
        return result.select(*by, "node", "depth", F.explode(F.sequence(F.lit(1), "paths")).alias("_copy")).drop("_copy")
    return result


def at_depth(reached: DataFrame, depth: int) -> DataFrame:
    """One level of a search result."""
    return reached.where(F.col("depth") == depth)


def level_sizes(reached: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per ``[by...,] depth``: distinct non-null nodes and their summed paths."""
    return (
        reached.where(F.col("node").isNotNull())
        .groupBy(*by, "depth")
        .agg(F.count(F.lit(1)).alias("n_nodes"), F.sum("paths").alias("n_paths"))
    )
