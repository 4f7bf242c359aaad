"""PageRank over an interaction edge table, in three modes.

The default mode is the unnormalised recurrence

    r0(u)     = 1 / N                       for each non-null source u (N counts
                                            distinct sources, a null source included)
    r'(v)     = 0.15 + sum 0.85 * r(u) / L(u) over edge rows u -> v with r(u) known

where ``L(u)`` counts u's rows with a non-null target. A node with no ranked
in-neighbour has no row in the next round, and rows to a null target feed a
null node that never passes rank on. ``keep_all_nodes`` keeps every endpoint
(of rows with both ends non-null) each round with at least 0.15, starting
non-sources at 0. ``converged`` iterates the keep-all recurrence from 1.0 to
its fixed point.

Plan: parallel rows are collapsed once into ``(from_node, to_node, mult)``,
persisted and reused every round. Sources with very many targets are *salted*:
their rows are spread over several buckets by target hash and their rank row is
replicated per bucket, so a hot source's work is split across tasks instead of landing
in one join partition. Ranks are divided by ``L`` before that, one row per
node, so no other join touches the edges. Each round's ranks are written.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replygraph.operators.iteration import discard, keep, materialize, materialize_observed, sized_broadcast
from replygraph.operators.skew import Salted, join_split, salt_edges

DAMPING = 0.85
#: Earlier rounds that the start of the next one may draw on, besides the last.
EARLIER_ROUNDS = 5


def link_counts(edges: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Non-null targets per source: ``[by...,] node, n_links`` (a null source is one row)."""
    return edges.groupBy(*by, F.col("from_node").alias("node")).agg(F.count("to_node").alias("n_links"))


def initial_ranks(edges: DataFrame) -> DataFrame:
    """``1/N`` for each of the N distinct sources, a null source included: ``node, rank``."""
    sources = edges.select(F.col("from_node").alias("node")).distinct()
    n = sources.count()
    return sources.select("node", F.lit(1.0 / n if n else 0.0).alias("rank"))


def transition_weights(edges: DataFrame) -> DataFrame:
    """Each row with a non-null source and its weight ``1 / L(source)`` (null when L is 0)."""
    links = link_counts(edges).where(F.col("node").isNotNull())
    rows = edges.where(F.col("from_node").isNotNull()).select("from_node", "to_node", F.monotonically_increasing_id().alias("_row"))
    return join_split(rows, links.withColumnRenamed("node", "from_node"), "from_node", spread_by="_row").select(
        "from_node", "to_node", F.try_divide(F.lit(1.0), F.col("n_links")).alias("weight")
    )


def _transitions(edges: DataFrame, by: tuple[str, ...]) -> tuple[Salted, DataFrame]:
    """Salted edges ``[by...,] from_node, to_node, mult, salt`` and the sources' ``[by...,] node, n_links``, both persisted."""
    grouped = (
        edges.where(F.col("from_node").isNotNull())
        .groupBy(*by, "from_node", "to_node")
        .agg(F.count(F.lit(1)).alias("mult"))
    )
    salted = salt_edges(grouped, by=by)
    per_source = F.sum(F.when(F.col("to_node").isNotNull(), F.col("mult"))).alias("n_links")
    links = salted.edges.groupBy(*by, F.col("from_node").alias("node")).agg(per_source)
    return salted, keep(links.where(F.col("n_links") > 0))


def _contributions(salted: Salted, links: DataFrame, ranks: DataFrame, by: tuple[str, ...], damping: float) -> DataFrame:
    """Incoming rank per target: each node's share per link joined to the salted edges on
    ``(source, salt)``; only the node side moves, the edges stay in place."""
    shares = ranks.join(links, [*by, "node"]).select(
        *by, F.col("node").alias("from_node"), (F.col("rank") * F.lit(damping) / F.col("n_links")).alias("share"))
    return _incoming(salted, shares, by)


def _incoming(salted: Salted, shares: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``[by...,] node, incoming``: the shares per link, ``[by...,] from_node, share``, summed up over each node's incoming links."""
    joined = salted.edges.join(salted.spread(shares, "from_node"), [*by, "from_node", "salt"], "inner")
    return joined.groupBy(*by, F.col("to_node").alias("node")).agg(F.sum(F.col("share") * F.col("mult")).alias("incoming"))


def pagerank(edges: DataFrame, num_iter: int = 5, damping: float = DAMPING, keep_all_nodes: bool = False,
             by: tuple[str, ...] = ()) -> DataFrame:
    """Fixed-round PageRank: ``[by...,] node, rank`` (see the module notes for the modes)."""
    by = tuple(by)
    if keep_all_nodes:
        edges = edges.where(F.col("from_node").isNotNull() & F.col("to_node").isNotNull())
    salted, links = _transitions(edges, by)
    try:
        ranks = start = materialize(_start(edges, by, keep_all_nodes))
        nodes = None
        if keep_all_nodes:
            nodes = keep(ranks.select(*by, "node"))
        for _ in range(num_iter):
            incoming = _contributions(salted, links, ranks, by, damping)
            if keep_all_nodes:
                nxt = nodes.join(incoming, [*by, "node"], "left").select(
                    *by, "node", (F.lit(1.0 - damping) + F.coalesce("incoming", F.lit(0.0))).alias("rank"))
            else:
                nxt = incoming.select(*by, "node", (F.lit(1.0 - damping) + F.col("incoming")).alias("rank"))
            previous, ranks = ranks, materialize(nxt)
            if previous is not start:
                discard(previous)
        if nodes is not None:
            nodes.unpersist()
    finally:
        links.unpersist()
        salted.unpersist()
    return ranks


def _start(edges: DataFrame, by: tuple[str, ...], keep_all_nodes: bool) -> DataFrame:
    sources = edges.select(*by, F.col("from_node").alias("node")).distinct()
    counts = sources.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    if by:
        n_groups = counts.count()
        start = sources.join(sized_broadcast(counts, n_groups), list(by), "inner")
    else:
        n = counts.first()
        start = sources.withColumn("_n", F.lit(n._n if n else 0))
    start = start.where(F.col("node").isNotNull()).select(*by, "node", (F.lit(1.0) / F.col("_n")).alias("rank"))
    if not keep_all_nodes:
        return start
    targets = edges.select(*by, F.col("to_node").alias("node"))
    everyone = sources.where(F.col("node").isNotNull()).unionByName(targets).distinct()
    return everyone.join(start, [*by, "node"], "left").select(
        *by, "node", F.coalesce("rank", F.lit(0.0)).alias("rank"))


def _mix(products: np.ndarray) -> list[float]:
    """How far to go back from the last round's ranks towards each earlier round's, so that the changes
    cancel out best (least squares). ``products`` holds the changes' inner products, the last round first."""
    nearer = products[0, 0] - products[0, 1:]
    between = nearer[:, None] - products[None, 0, 1:] + products[1:, 1:]
    return [float(w) for w in np.linalg.lstsq(between, nearer, rcond=1e-12)[0]]


def pagerank_converged(edges: DataFrame, rel_tol: float = 5e-7, damping: float = DAMPING,
                       max_iter: int = 1000) -> DataFrame:
    """Fixed point of the keep-all recurrence over complete rows: ``node, rank``.

    Iterates from 1.0 until no rank changes by more than ``(1 - damping) * rel_tol``. The
    remaining changes then add up to at most ``rel_tol`` of every node's rank, wherever the
    round started. So a round may start from a mix of the last rounds' ranks whose changes nearly
    cancel out (Anderson, 1965), which takes far fewer rounds. Changes shrink by ``damping`` in a plain round;
    where mixing did worse, plain rounds follow until they are that much smaller than at the last mix.
    Raises if ``max_iter`` rounds don't suffice. The returned ranks are those that a round computed.
    """
    edges = edges.where(F.col("from_node").isNotNull() & F.col("to_node").isNotNull())
    salted, links = _transitions(edges, ())
    try:
        everyone = edges.select(F.col("from_node").alias("node")).unionByName(
            edges.select(F.col("to_node").alias("node"))).distinct()
        state = materialize(everyone.join(links, "node", "left").select("node", "n_links", F.lit(1.0).alias("rank0")))
        start, products, mixed_at = F.col("rank0"), np.zeros((0, 0)), float("inf")
        for _ in range(max_iter):
            earlier = range(min(len(products), EARLIER_ROUNDS))
            shares = state.where("n_links > 0").select(
                F.col("node").alias("from_node"), (start * F.lit(damping) / F.col("n_links")).alias("share"))
            # The ranks and changes of earlier rounds move up by one column.
            before = state.select("node", "n_links", start.alias("start"), *[
                F.col(f"{what}{k}").alias(f"{what}{k + 1}") for k in earlier for what in ("rank", "change")])
            rank = F.lit(1.0 - damping) + F.coalesce("incoming", F.lit(0.0))
            after = before.join(_incoming(salted, shares), "node", "left").withColumn("rank0", rank).withColumn(
                "change0", F.col("rank0") - F.col("start")).drop("incoming", "start")
            previous = state
            state, stats = materialize_observed(
                after,
                # Changes of the size of rounding errors don't count.
                most=F.max(F.abs("change0") - F.col("rank0") * 1e-14), size=F.sum(F.abs("change0")),
                **{f"by{k}": F.sum(F.col("change0") * F.col(f"change{k}")) for k in range(len(earlier) + 1)},
            )
            discard(previous)
            if (stats["most"] or 0.0) <= (1.0 - damping) * rel_tol:
                break
            row = np.array([stats[f"by{k}"] for k in range(len(earlier) + 1)])
            products = np.block([[row[:1, None], row[None, 1:]], [row[1:, None], products[:len(earlier), :len(earlier)]]])
            start = F.col("rank0")
            if len(products) > 1 and stats["size"] <= damping * mixed_at:
                mixed_at = stats["size"]
                for k, weight in enumerate(_mix(products), 1):
                    start = start - F.lit(weight) * (F.col("rank0") - F.col(f"rank{k}"))
        else:
            raise RuntimeError(f"ranks still change after {max_iter} rounds")
    finally:
        links.unpersist()
        salted.unpersist()
    return state.select("node", F.col("rank0").alias("rank"))


def pagerank_tolerance(edges: DataFrame, rel_tol: float = 5e-3, damping: float = DAMPING) -> DataFrame:
    """The same fixed point, stopped once the estimated error is within ``rel_tol``."""
    return pagerank_converged(edges, rel_tol=rel_tol, damping=damping)


def top_ranked(ranks: DataFrame, k: int = 10) -> DataFrame:
    """The k non-null nodes of highest rank, ties within relative 1e-9 by ascending id:
    ``position, node, rank``."""
    ranked = ranks.where(F.col("node").isNotNull())
    last = ranked.orderBy(F.desc("rank")).limit(k).agg(F.min("rank")).first()[0]
    near = ranked.where(F.col("rank") >= F.lit(last) * (1 - 1e-9 * k))
    # Neighbours in rank order tie if they differ by no more than rounding.
    by_rank = Window.orderBy(F.desc("rank"), "node")
    lower = (F.col("rank") < F.lag("rank").over(by_rank) * (1 - 1e-9)).cast("int")
    tied = near.withColumn("_lower", F.coalesce(lower, F.lit(0))).withColumn("_group", F.sum("_lower").over(by_rank))
    position = F.row_number().over(Window.orderBy("_group", "node"))
    return tied.select(position.alias("position"), "node", "rank").where(F.col("position") <= k)
