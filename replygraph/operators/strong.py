"""Who can reach whom along the direction of interactions: strong components and the bow tie.

Two nodes share a strong component if each reaches the other. Every round, each node takes the greatest
label that reaches it. A node that keeps its own label is a root, and those of its colour that
reach it back are its component (Orzan, 2004). Busy nodes have the greatest labels, so
the giant component goes in the first round; ties go by a hash, so that long chains fall into pieces
instead of losing one node a round. Links between colours, and links from or to
loose ends, lie on no cycle and go.

``by`` columns (for example the kind of interaction) keep graphs apart that are searched in the same jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replygraph.operators.edges import both_ends, drop_self_loops
from replygraph.operators.iteration import discard, materialize, materialize_observed
from replygraph.operators.skew import salt_edges
from replygraph.runtime import broadcast_row_limit


def spread_labels(links: DataFrame, start: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The greatest label that reaches each node along ``links`` (``[by...,] u, v``): ``[by...,] node, label``.

    ``start`` holds the first labels in the same columns; nodes that no label reaches have no row. Only nodes whose
    label has just risen pass it on. They are broadcast while their counted number allows, else joined to salted links.
    """
    keys = [*by, "node"]
    salted = None
    state, size = materialize_observed(start.select(*keys, "label", F.lit(True).alias("fresh")), fresh=F.count(F.lit(1)))
    try:
        while size["fresh"]:
            front = state.where("fresh").select(*by, F.col("node").alias("u"), F.col("label").alias("got"))
            if size["fresh"] <= broadcast_row_limit(links.sparkSession):
                steps = links.join(F.broadcast(front), [*by, "u"])
            else:
                salted = salted or salt_edges(links, key="u", spread_by="v", by=by)
                steps = salted.edges.join(salted.spread(front, "u"), [*by, "u", "salt"])
            steps = steps.groupBy(*by, F.col("v").alias("node")).agg(F.max("got").alias("got"))
            risen = F.col("got").isNotNull() & (F.col("label").isNull() | (F.col("got") > F.col("label")))
            merged = state.drop("fresh").join(steps, keys, "full")
            previous = state
            state, size = materialize_observed(
                merged.select(*keys, F.greatest("label", "got").alias("label"), risen.alias("fresh")), fresh=F.count_if("fresh"))
            discard(previous)
    finally:
        if salted:
            salted.unpersist()
    return state.select(*keys, "label")


def _backwards(links: DataFrame, by: tuple[str, ...]) -> DataFrame:
    return links.select(*by, F.col("v").alias("u"), F.col("u").alias("v"))


def _on_cycles(links: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """``links`` without those that start where none ends or end where none starts."""
    return links.join(links.select(*by, F.col("v").alias("u")).distinct(), [*by, "u"], "left_semi").join(
        links.select(*by, F.col("u").alias("v")).distinct(), [*by, "v"], "left_semi")


def _coloured(links: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """``[by...,] node, label`` with the greatest label that reaches each node, its own included."""
    ends = links.select(*by, F.inline(F.array(
        F.struct(F.col("u").alias("node"), F.lit(1).alias("leaving")), F.struct(F.col("v").alias("node"), F.lit(0).alias("leaving")))))
    # A node lies on at most as many cycles without a shared link as the lesser of its two counts.
    busy = F.least(F.sum("leaving"), F.count_if(F.col("leaving") == 0))
    own = ends.groupBy(*by, "node").agg(busy.alias("busy"))
    return spread_labels(links, own.select(*by, "node", F.struct("busy", F.xxhash64("node").alias("mixed"), "node").alias("label")), by)


def distinct_links(edges: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``[by...,] u, v`` once for each ordered pair of different users that a row links."""
    return drop_self_loops(edges).select(*by, F.col("from_node").alias("u"), F.col("to_node").alias("v")).distinct()


def strong_components(edges: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``[by...,] node, component, size`` of every non-null id at either end of a row.

    ``component`` is the smallest id among those that a node reaches and that reach it, ``size`` their number; a
    node on no cycle is alone. Repeated rows and self-loops don't matter, and rows with a null end lead nowhere.
    """
    by = tuple(by)
    count = {"n": F.count(F.lit(1))}
    links, size = materialize_observed(distinct_links(edges, by), **count)
    found = []
    while size["n"]:
        cycles = materialize(_on_cycles(links, by))
        colours = _coloured(cycles, by)
        ends = [colours.select(*by, F.col("node").alias(end), F.col("label.node").alias(f"of_{end}")) for end in "uv"]
        within = materialize(cycles.join(ends[0], [*by, "u"]).join(ends[1], [*by, "v"]).where("of_u = of_v").select(*by, "u", "v"))
        roots = colours.where("label.node = node").select(*by, "node", F.col("node").alias("label"))
        members = spread_labels(_backwards(within, by), roots, by)
        found.append(members)
        done = members.select(*by, "node")
        rest = within.join(done.withColumnRenamed("node", "u"), [*by, "u"], "left_anti").join(
            done.withColumnRenamed("node", "v"), [*by, "v"], "left_anti")
        previous = links
        links, size = materialize_observed(rest, **count)
        for table in (previous, cycles, within):
            discard(table)
    nodes = both_ends(edges, *by).where(F.col("node").isNotNull()).select(*by, "node").distinct()
    if not found:
        return nodes.select(*by, "node", F.col("node").alias("component"), F.lit(1).cast("long").alias("size"))
    members = found[0]
    for more in found[1:]:
        members = members.unionByName(more)
    groups = members.groupBy(*by, "label").agg(F.min("node").alias("component"), F.count(F.lit(1)).alias("size"))
    # Groups of one need no row: a node without a group is alone.
    named = members.join(groups.where("size > 1"), [*by, "label"]).select(*by, "node", "component", "size")
    return nodes.join(named, [*by, "node"], "left").select(
        *by, "node", F.coalesce("component", "node").alias("component"), F.coalesce("size", F.lit(1)).alias("size"))


def bow_tie(edges: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Strong components with each node's place around the largest one: ``[by...,] node, component, size, part``.

    ``part`` is ``core`` in the component with the most nodes (on a tie, the one with the smallest id), ``in`` for others that reach it, ``out``
    for others that it reaches, ``side`` for others joined to it if direction is ignored and ``apart`` for the rest.
    """
    by = tuple(by)
    components = materialize(strong_components(edges, by))
    # Reversing all bits turns the order round without overflowing.
    first = F.max_by("component", F.struct("size", F.bitwise_not("component"))).alias("component")
    largest = components.groupBy(*by).agg(first)
    core = materialize(components.join(largest, [*by, "component"], "left_semi").select(*by, "node"))
    links = materialize(distinct_links(edges, by))
    ahead, back = links.withColumn("way", F.lit("out")), _backwards(links, by).withColumn("way", F.lit("in"))
    ways = ahead.unionByName(back).unionByName(ahead.unionByName(back).withColumn("way", F.lit("side")))
    start = core.select(*by, "node", F.explode(F.array(*map(F.lit, ("in", "out", "side")))).alias("way"), F.lit(1).alias("label"))
    joined = spread_labels(ways, start, (*by, "way")).join(core, [*by, "node"], "left_anti")
    # Whoever has a way in or out is also joined at the side, which sorts last.
    parts = joined.groupBy(*by, "node").agg(F.min("way").alias("part")).unionByName(core.withColumn("part", F.lit("core")))
    return components.join(parts, [*by, "node"], "left").select(*by, "node", "component", "size", F.coalesce("part", F.lit("apart")).alias("part"))
