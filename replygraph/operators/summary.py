"""Undirected graph summaries: order, size, components, eccentricities and diameter.

Undirected simple graphs are edge tables ``u, v`` with ``u < v``, one row per
edge. Everything here is a distributed table computation; no graph is ever
collected to one machine.

* Components contract the edge table round by round until each node points at
  the smallest id of its component; each round is written as a table.
* Eccentricities use a bit-parallel multi-source search: 64 sources share one
  ``long`` mask per node and block, and masks are merged with ``bit_or``
  (Then et al., "The More the Merrier", PVLDB 2014). A source's eccentricity
  is the last round in which its bit reached a new node.
* The exact diameter uses iFUB (Crescenzi et al., TCS 2013): one search from
  a high-degree node, then the eccentricities of its farthest levels only,
  level by level, until the lower bound exceeds what any closer pair could
  reach. Each level's sources are searched together in bit-parallel batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replygraph.operators.iteration import discard, keep, materialize, materialize_observed, sized_broadcast
from replygraph.operators.traversal import bfs

_BITS = 64
# Sources searched together in one bit-parallel batch (64 masks of 64 bits).
DEFAULT_BATCH_SOURCES = 4096


def to_undirected(edges: DataFrame) -> DataFrame:
    """Collapse directed rows into a simple undirected graph ``u < v``.

    Rows with a null endpoint and self-loops are dropped; ``(a, b)`` and
    ``(b, a)`` give one edge.
    """
    return (
        edges.where(F.col("from_node").isNotNull() & F.col("to_node").isNotNull()
                    & (F.col("from_node") != F.col("to_node")))
        .select(F.least("from_node", "to_node").alias("u"), F.greatest("from_node", "to_node").alias("v"))
        .distinct()
    )


def undirected_nodes(und: DataFrame) -> DataFrame:
    """The endpoints of an undirected edge table: ``node``."""
    return und.select(F.col("u").alias("node")).unionByName(und.select(F.col("v").alias("node"))).distinct()


def graph_order(und: DataFrame) -> DataFrame:
    """Number of nodes: ``n_nodes``."""
    return undirected_nodes(und).agg(F.count(F.lit(1)).alias("n_nodes"))


def graph_size(und: DataFrame) -> DataFrame:
    """Number of undirected edges: ``n_edges``."""
    return und.agg(F.count(F.lit(1)).alias("n_edges"))


def adjacency(und: DataFrame) -> DataFrame:
    """Both directions of every undirected edge: ``src, dst``."""
    return und.select(F.col("u").alias("src"), F.col("v").alias("dst")).unionByName(
        und.select(F.col("v").alias("src"), F.col("u").alias("dst"))
    )


def connected_components(und: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``node, component`` with ``component`` the smallest id in the node's component.

    ``nodes`` may add isolated nodes (their own component); by default the
    nodes are the edges' endpoints.

    Each round replaces the edges by ones that point to smaller ids (large-star and
    small-star, Kiveris et al., SoCC 2014) until every node points straight at the
    smallest id it can reach. The number of rounds grows with the logarithm of the
    number of nodes, not with the graph's diameter. No round broadcasts the nodes:
    links that point to few ids compress so well that their files look small.
    """
    fingerprint = {"n": F.count(F.lit(1)), "mix": F.bit_xor(F.xxhash64("node", "to"))}
    links, state = materialize_observed(
        und.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("to"))
        .where("node != to").distinct(), **fingerprint)
    while state["n"]:
        both = links.union(links.select("to", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"))
        lifted = both.where("to > node").join(lowest.hint("merge"), "node").select(
            F.col("to").alias("node"), F.col("low").alias("to")).distinct()
        lowest = lifted.groupBy("node").agg(F.min("to").alias("low"))
        moved = lifted.join(lowest.hint("merge"), "node").where("to != low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        merged, now = materialize_observed(
            moved.union(lowest.select("node", F.col("low").alias("to"))).distinct(), **fingerprint)
        discard(links)
        links, done, state = merged, now == state, now
        if done:
            break
    pointed = links.select("node", F.col("to").alias("component"))
    if nodes is None:
        return pointed.union(pointed.select("component", "component")).distinct()
    return nodes.select("node").distinct().join(pointed, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))


def component_sizes(components: DataFrame) -> DataFrame:
    """``node, component, size`` from ``node, component``.

    Sizes are one row per component, joined back; a giant component's key is
    hot on the node side, which adaptive skew-join handling splits.
    """
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component", "inner").select("node", "component", "size")


def largest_component(components: DataFrame) -> DataFrame:
    """One row ``component, n_nodes``: most nodes, ties to the smallest id."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("n_nodes"))
    return sizes.orderBy(F.col("n_nodes").desc(), F.col("component").asc()).limit(1)


def _index_sources(sources: DataFrame, n_sources: int) -> DataFrame:
    """Give each source a ``blk`` (mask number) and ``bit`` (0..63), without a global sort.

    Sources are hashed into groups of about 48, numbered inside each group, and
    groups that overflow 64 spill into further masks, so every ``(blk, bit)``
    is unique.
    """
    n_groups = max(1, -(-n_sources // 48))
    grouped = sources.select("node").distinct().withColumn("_g", F.pmod(F.xxhash64("node"), F.lit(n_groups)))
    ranked = grouped.withColumn("_r", F.row_number().over(Window.partitionBy("_g").orderBy("node")) - 1)
    return ranked.select(
        "node",
        (F.col("_g") * 1_000_000 + F.floor(F.col("_r") / _BITS)).cast("long").alias("blk"),
        (F.col("_r") % _BITS).cast("int").alias("bit"),
    )


def _searched(adj: DataFrame, indexed: DataFrame) -> DataFrame:
    """Bit-parallel search from indexed sources: ``node, eccentricity`` per source.

    Each round joins the frontier masks to the adjacency, ORs them per
    ``(node, blk)`` and merges them into the visited masks with one full outer
    join; the merged table holds both the visited masks and the newly set
    bits, so a round is a single job.
    """
    zero = F.lit(0).cast("long")
    start = indexed.groupBy("node", "blk").agg(F.bit_or(F.expr("shiftleft(CAST(1 AS BIGINT), bit)")).alias("mask"))
    visited, stats = materialize_observed(start, n=F.count(F.lit(1)))
    frontier, n_frontier = visited, stats["n"]
    advanced = []
    rnd = 0
    while n_frontier:
        rnd += 1
        front = sized_broadcast(frontier, n_frontier)
        reach = (
            front.join(adj, front.node == adj.src, "inner")
            .groupBy(F.col("dst").alias("node"), "blk")
            .agg(F.bit_or("mask").alias("reach"))
        )
        old = F.coalesce("mask", zero)
        fresh = F.coalesce("reach", zero).bitwiseAND(F.bitwise_not(old))
        merged, stats = materialize_observed(
            visited.join(reach, ["node", "blk"], "full").select(
                "node", "blk", old.bitwiseOR(fresh).alias("mask"), fresh.alias("fresh")),
            n=F.sum((F.col("fresh") != 0).cast("long")),
        )
        n_frontier = stats["n"] or 0
        frontier = merged.where(F.col("fresh") != 0).select("node", "blk", F.col("fresh").alias("mask"))
        if n_frontier:
            advanced.append(frontier.groupBy("blk").agg(F.bit_or("mask").alias("mask")).withColumn("round", F.lit(rnd)))
        visited = merged.select("node", "blk", "mask")
    if not advanced:
        return indexed.select("node", F.lit(0).alias("eccentricity"))
    rounds = reduce(DataFrame.unionByName, advanced)
    hit = indexed.join(rounds, "blk", "inner").where(F.expr("shiftright(mask, bit) & 1") == 1)
    last = hit.groupBy("node").agg(F.max("round").alias("eccentricity"))
    return indexed.join(last, "node", "left").select(
        "node", F.coalesce("eccentricity", F.lit(0)).cast("int").alias("eccentricity")
    )


def eccentricities(und: DataFrame, sources: DataFrame, batch_sources: int = DEFAULT_BATCH_SOURCES,
                   n_sources: int | None = None) -> DataFrame:
    """``node, eccentricity`` for each source: the largest distance to a node it reaches.

    ``n_sources``, the number of distinct sources, is counted when not given.
    """
    if n_sources is None:
        n_sources = sources.select("node").distinct().count()
    adj = keep(adjacency(und))
    try:
        indexed = materialize(_index_sources(sources, n_sources))
        blocks = sorted(r.blk for r in indexed.select("blk").distinct().collect())
        per_batch = max(1, batch_sources // _BITS)
        parts = []
        for i in range(0, len(blocks), per_batch):
            chunk = indexed.where(F.col("blk").isin(blocks[i:i + per_batch]))
            parts.append(materialize(_searched(adj, chunk)))
        if not parts:
            return sources.select("node").limit(0).withColumn("eccentricity", F.lit(0))
        return reduce(DataFrame.unionByName, parts)
    finally:
        adj.unpersist()


def _hub(und: DataFrame) -> int | None:
    """A node of highest degree (smallest id on ties)."""
    deg = adjacency(und).groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("d"))
    best = deg.orderBy(F.col("d").desc(), F.col("node").asc()).limit(1).collect()
    return best[0].node if best else None


def _levels(und: DataFrame, origin: int) -> DataFrame:
    """Distances from one node: ``node, depth``."""
    spark = und.sparkSession
    directed = adjacency(und).select(F.col("src").alias("from_node"), F.col("dst").alias("to_node"))
    origins = spark.createDataFrame([(origin,)], "node bigint")
    return bfs(directed, origins, max_depth=1 << 30, count_paths=False).select("node", "depth")


def _farthest(levels: DataFrame):
    return levels.orderBy(F.col("depth").desc(), F.col("node").asc()).limit(1).first()


def _sweep(und: DataFrame):
    """Two-sweep from a hub: (lower bound on the diameter, a central node).

    The hub's farthest node ``a`` is searched from; ``ecc(a)`` is a lower
    bound, and a node halfway along a shortest path from ``a`` to its
    farthest node ``b`` is a good centre for iFUB.
    """
    hub = _hub(und)
    if hub is None:
        return 0, None
    a = _farthest(_levels(und, hub))
    from_a = _levels(und, a.node)
    b = _farthest(from_a)
    if b.depth < 2:
        return b.depth, a.node
    from_b = _levels(und, b.node).withColumnRenamed("depth", "db")
    half = b.depth // 2
    mid = (
        from_a.where(F.col("depth") == half).join(from_b, "node")
        .where(F.col("depth") + F.col("db") == b.depth)
        .orderBy("node").limit(1).first()
    )
    return b.depth, mid.node


def diameter_of_connected(und: DataFrame) -> int:
    """Exact diameter of a connected undirected graph (0 for no edges), by iFUB.

    Search from a central node u; its levels F_i at distance i from u. Any two
    nodes within distance i-1 of u are at most 2(i-1) apart, so once the best
    eccentricity found among the outer levels reaches 2(i-1) it is the
    diameter. Levels are processed outermost first, each as one bit-parallel
    multi-source search.
    """
    lower, centre = _sweep(und)
    if centre is None:
        return 0
    levels = _levels(und, centre)
    top = levels.agg(F.max("depth")).first()[0]
    lower = max(lower, top)
    for i in range(top, 0, -1):
        if lower >= 2 * i:
            return lower
        fringe = levels.where(F.col("depth") == i).select("node")
        lower = max(lower, eccentricities(und, fringe).agg(F.max("eccentricity")).first()[0] or 0)
        if lower >= 2 * (i - 1):
            return lower
    return lower


def two_sweep_eccentricity(und: DataFrame) -> int:
    """An eccentricity ``d`` of a connected graph with ``D/2 <= d <= D``: the largest
    distance from the farthest node of a hub."""
    lower, _ = _sweep(und)
    return lower


def restrict(und: DataFrame, nodes: DataFrame, n_nodes: int) -> DataFrame:
    """Edges of ``und`` whose ``u`` is in ``nodes`` (a whole component when ``nodes`` is one)."""
    ids = sized_broadcast(nodes.select(F.col("node").alias("u")), n_nodes)
    return und.join(ids, "u", "left_semi")


def diameter(und: DataFrame, all_sources_limit: int = DEFAULT_BATCH_SOURCES) -> DataFrame:
    """One row ``diameter int, connected boolean``; null and false unless the graph
    has a node and is connected.

    A graph of at most ``all_sources_limit`` nodes is searched from every node
    at once (one bit-parallel batch, diameter + 1 rounds); larger graphs use
    iFUB. Both are exact.
    """
    spark = und.sparkSession
    comps, stats = materialize_observed(
        connected_components(und),
        n=F.count(F.lit(1)),
        c=F.sum((F.col("component") == F.col("node")).cast("long")),
    )
    if not stats["n"] or stats["c"] != 1:
        return spark.createDataFrame([(None, False)], "diameter int, connected boolean")
    if stats["n"] <= all_sources_limit:
        d = eccentricities(und, comps.select("node"), n_sources=stats["n"]).agg(F.max("eccentricity")).first()[0]
    else:
        d = diameter_of_connected(und)
    return spark.createDataFrame([(int(d), True)], "diameter int, connected boolean")


def clustering_coefficients(und: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, degree, triangles, coefficient`` for each of ``nodes``; 0 below two neighbours.

    Every edge is looked at from its end with fewer neighbours only. Of ``m`` edges no node
    then keeps more than ``sqrt(2 m)``, so hubs don't pair all their neighbours.
    """
    degrees = materialize(adjacency(und).groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("degree")))
    rank = F.struct("degree", "node")
    ends = und.join(degrees.select(F.col("node").alias("u"), rank.alias("ru")), "u").join(
        degrees.select(F.col("node").alias("v"), rank.alias("rv")), "v")
    kept = materialize(ends.select(F.least("ru", "rv")["node"].alias("low"), F.greatest("ru", "rv")["node"].alias("high")))
    wedges = kept.withColumnRenamed("high", "u").join(kept.withColumnRenamed("high", "v"), "low").where("u < v")
    corners = wedges.join(und, ["u", "v"]).select(F.explode(F.array("low", "u", "v")).alias("node"))
    triangles = corners.groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))
    zero = F.lit(0).cast("long")
    counted = nodes.join(degrees, "node", "left").join(triangles, "node", "left").select(
        "node", F.coalesce("degree", zero).alias("degree"), F.coalesce("triangles", zero).alias("triangles"))
    pairs = F.col("degree") * (F.col("degree") - 1) / 2
    return counted.withColumn("coefficient", F.when(F.col("degree") > 1, F.col("triangles") / pairs).otherwise(F.lit(0.0)))
