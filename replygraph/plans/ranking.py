"""PageRank jobs over the interaction graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replygraph.operators import pagerank as pr
from replygraph.runtime import new_table_path
from replygraph.sources.sinks import write_table
from replygraph.sources.tables import read_interactions

ROUNDS = 5


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_interactions(spark, data_dir).select("from_node", "to_node", "edge_type")


def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The start vector: 1/N for each distinct source, a null source included."""
    return pr.initial_ranks(_edges(spark, data_dir))


def link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null out-links per source, the PageRank divisor."""
    return pr.link_counts(_edges(spark, data_dir))


def transition_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's transition weight, one over its source's non-null link count."""
    return pr.transition_weights(_edges(spark, data_dir))


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One round from the start vector."""
    return pr.pagerank(_edges(spark, data_dir), num_iter=1)


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five unnormalised rounds, damping 0.85, constant 0.15."""
    return pr.pagerank(_edges(spark, data_dir), num_iter=ROUNDS)


def pagerank_by_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-round ranks written in ascending node order (null last)."""
    order = [F.col("node").asc_nulls_last()]
    written = write_table(pr.pagerank(_edges(spark, data_dir), num_iter=ROUNDS),
                          new_table_path(spark, "pagerank_by_node"), order_by=order)
    return written.orderBy(*order)


def pagerank_keep_all_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rounds that keep every node with at least 0.15."""
    return pr.pagerank(_edges(spark, data_dir), num_iter=ROUNDS, keep_all_nodes=True)


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keep-all recurrence iterated to its fixed point."""
    return pr.pagerank_converged(_edges(spark, data_dir))


def approx_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed point to a loose tolerance (well within 1% of each rank)."""
    return pr.pagerank_tolerance(_edges(spark, data_dir), rel_tol=1e-3)


def pagerank_per_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-round PageRank run separately on each layer, all layers in the same jobs."""
    return pr.pagerank(_edges(spark, data_dir), num_iter=ROUNDS, by=("edge_type",))


def top_pagerank_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users with the highest five-round rank."""
    return pr.top_ranked(pagerank(spark, data_dir), 10)


LINK_COUNTS_SQL = "SELECT from_node AS node, count(to_node) AS n_links FROM interactions GROUP BY from_node"

INITIAL_RANKS_SQL = """
SELECT node, 1.0::DOUBLE / (SELECT count(*) FROM (SELECT DISTINCT from_node FROM interactions)) AS rank
FROM (SELECT DISTINCT from_node AS node FROM interactions)
"""

TRANSITION_WEIGHTS_SQL = f"""
SELECT i.from_node, i.to_node, CASE WHEN l.n_links > 0 THEN 1.0::DOUBLE / l.n_links END AS weight
FROM interactions i JOIN ({LINK_COUNTS_SQL}) l ON i.from_node = l.node
"""


def _round(prev: str) -> str:
    return f"""(SELECT e.to_node AS node, 0.15::DOUBLE + sum(0.85::DOUBLE * r.rank / l.n_links) AS rank
     FROM interactions e JOIN {prev} r ON e.from_node = r.node
     JOIN ({LINK_COUNTS_SQL}) l ON l.node = e.from_node AND l.n_links > 0
     GROUP BY e.to_node)"""


_R0 = f"(SELECT node, rank FROM ({INITIAL_RANKS_SQL}) WHERE node IS NOT NULL)"


def _rounds(n: int) -> str:
    expr = _R0
    for _ in range(n):
        expr = _round(expr)
    return expr


PAGERANK_STEP_SQL = f"SELECT node, rank FROM {_rounds(1)}"

PAGERANK_SQL = f"SELECT node, rank FROM {_rounds(ROUNDS)}"

PAGERANK_BY_NODE_SQL = PAGERANK_SQL

_COMPLETE = "(SELECT from_node, to_node FROM interactions WHERE from_node IS NOT NULL AND to_node IS NOT NULL)"
_NODES = f"(SELECT from_node AS node FROM {_COMPLETE} UNION SELECT to_node FROM {_COMPLETE})"
_KEEP_R0 = f"""(SELECT n.node, CASE WHEN n.node IN (SELECT from_node FROM {_COMPLETE})
       THEN 1.0::DOUBLE / (SELECT count(DISTINCT from_node) FROM {_COMPLETE}) ELSE 0.0::DOUBLE END AS rank
     FROM {_NODES} n)"""


def _keep_round(prev: str) -> str:
    return f"""(SELECT n.node, 0.15::DOUBLE + coalesce(c.incoming, 0.0::DOUBLE) AS rank FROM {_NODES} n
     LEFT JOIN (SELECT e.to_node AS node, sum(0.85::DOUBLE * r.rank / l.n) AS incoming
                FROM {_COMPLETE} e JOIN {prev} r ON e.from_node = r.node
                JOIN (SELECT from_node, count(*) AS n FROM {_COMPLETE} GROUP BY from_node) l
                  ON l.from_node = e.from_node
                GROUP BY e.to_node) c ON c.node = n.node)"""


def _keep_rounds(n: int) -> str:
    expr = _KEEP_R0
    for _ in range(n):
        expr = _keep_round(expr)
    return expr


PAGERANK_KEEP_ALL_NODES_SQL = f"SELECT node, rank FROM {_keep_rounds(ROUNDS)}"
