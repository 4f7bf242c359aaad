"""Degree centrality and layer profiles of the whole interaction graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replygraph.operators import activity as act
from replygraph.operators import edges as ed
from replygraph.operators.iteration import materialize
from replygraph.operators.ranking import refreshed_ranks, top_k
from replygraph.plans.loading import VALIDATED_INTERACTION_LOAD_SQL, new_edges
from replygraph.runtime import broadcast_row_limit, new_table_path
from replygraph.sources.lines import classify_lines, read_layer_lines, valid_edges
from replygraph.sources.sinks import write_table
from replygraph.sources.tables import read_interactions


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming interaction rows per user over all layers."""
    return act.in_degree(read_interactions(spark, data_dir))


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing interaction rows per user over all layers."""
    return act.out_degree(read_interactions(spark, data_dir))


def top_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five users with the highest in-degree."""
    return top_k(in_degree(spark, data_dir), "in_degree", 5)


def top_out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five users with the highest out-degree."""
    return top_k(out_degree(spark, data_dir), "out_degree", 5)


def degree_centrality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five users by in-degree and by out-degree, written as one table."""
    edges = read_interactions(spark, data_dir)
    ins = top_k(act.in_degree(edges, name="degree"), "degree", 5)
    outs = top_k(act.out_degree(edges, name="degree"), "degree", 5)
    report = ins.select(F.lit("in").alias("direction"), "rank", "node", "degree").unionByName(
        outs.select(F.lit("out").alias("direction"), "rank", "node", "degree")
    ).coalesce(1)
    return write_table(report, new_table_path(spark, "degree_centrality_report"))


def degree_refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-degree and rank, before and after, of each user whom edges from new lines point to.

    Writes the edge table with the new edges added, and the report.
    """
    edges = read_interactions(spark, data_dir)
    lines = valid_edges(classify_lines(read_layer_lines(spark, data_dir)))
    new = materialize(new_edges(edges, lines, broadcast_row_limit(spark)))
    write_table(edges.unionByName(new), new_table_path(spark, "interactions_refreshed"))
    return write_table(refreshed_ranks(edges, new), new_table_path(spark, "degree_refresh_report"))


def layer_degree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, in- and out-degree in each layer and overall."""
    return act.layer_degree_profile(read_interactions(spark, data_dir))


def self_loop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each user acts on their own posts, per layer."""
    return ed.self_loop_counts(read_interactions(spark, data_dir))


def graph_shape_by_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and multiplicity profile of each layer."""
    return act.graph_shape_by_layer(read_interactions(spark, data_dir))


def reciprocal_pairs_by_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per layer, distinct user pairs and those that interacted both ways."""
    return act.reciprocal_pairs_by_layer(read_interactions(spark, data_dir))


def drop_self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction rows that are not self-loops (nor have a null endpoint)."""
    return ed.drop_self_loops(read_interactions(spark, data_dir))


IN_DEGREE_SQL = "SELECT to_node AS node, count(*) AS in_degree FROM interactions GROUP BY to_node"

OUT_DEGREE_SQL = "SELECT from_node AS node, count(*) AS out_degree FROM interactions GROUP BY from_node"

TOP_IN_DEGREE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, node ASC NULLS LAST) AS INTEGER) AS rank,
       node, in_degree
FROM ({IN_DEGREE_SQL}) ORDER BY rank LIMIT 5
"""

TOP_OUT_DEGREE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY out_degree DESC, node ASC NULLS LAST) AS INTEGER) AS rank,
       node, out_degree
FROM ({OUT_DEGREE_SQL}) ORDER BY rank LIMIT 5
"""

DEGREE_CENTRALITY_REPORT_SQL = f"""
SELECT 'in' AS direction, rank, node, in_degree AS degree FROM ({TOP_IN_DEGREE_SQL})
UNION ALL
SELECT 'out', rank, node, out_degree FROM ({TOP_OUT_DEGREE_SQL})
"""

LAYER_DEGREE_PROFILE_SQL = """
WITH ends AS (
  SELECT from_node AS node,
         CAST(edge_type = 'answer' AS BIGINT) AS out_answer,
         CAST(edge_type = 'comment-on-question' AS BIGINT) AS out_cq,
         CAST(edge_type = 'comment-on-answer' AS BIGINT) AS out_ca,
         0 AS in_answer, 0 AS in_cq, 0 AS in_ca
  FROM interactions WHERE from_node IS NOT NULL
  UNION ALL
  SELECT to_node, 0, 0, 0,
         CAST(edge_type = 'answer' AS BIGINT),
         CAST(edge_type = 'comment-on-question' AS BIGINT),
         CAST(edge_type = 'comment-on-answer' AS BIGINT)
  FROM interactions WHERE to_node IS NOT NULL)
SELECT node,
       CAST(sum(out_answer) AS BIGINT) AS out_answer, CAST(sum(out_cq) AS BIGINT) AS out_cq,
       CAST(sum(out_ca) AS BIGINT) AS out_ca, CAST(sum(in_answer) AS BIGINT) AS in_answer,
       CAST(sum(in_cq) AS BIGINT) AS in_cq, CAST(sum(in_ca) AS BIGINT) AS in_ca,
       CAST(sum(out_answer + out_cq + out_ca + in_answer + in_cq + in_ca) AS BIGINT) AS degree
FROM ends GROUP BY node
"""

SELF_LOOP_COUNTS_SQL = """
SELECT from_node AS node, edge_type, count(*) AS n_self_loops
FROM interactions WHERE from_node = to_node GROUP BY from_node, edge_type
"""

GRAPH_SHAPE_BY_LAYER_SQL = """
WITH full_rows AS (
  SELECT * FROM interactions WHERE from_node IS NOT NULL AND to_node IS NOT NULL),
totals AS (
  SELECT edge_type, count(*) AS n_rows,
         count(*) FILTER (WHERE from_node IS NULL OR to_node IS NULL) AS n_null_endpoint
  FROM interactions GROUP BY edge_type),
pairs AS (
  SELECT edge_type, from_node, to_node, count(*) AS n FROM full_rows GROUP BY ALL),
per_layer AS (
  SELECT edge_type, count(*) AS n_pairs,
         CAST(coalesce(sum(n) FILTER (WHERE from_node = to_node), 0) AS BIGINT) AS n_self_loops,
         max(n) AS max_multiplicity
  FROM pairs GROUP BY edge_type),
nodes AS (
  SELECT edge_type, count(DISTINCT node) AS n_nodes FROM (
    SELECT edge_type, from_node AS node FROM full_rows
    UNION ALL SELECT edge_type, to_node FROM full_rows) GROUP BY edge_type),
repeats AS (
  SELECT edge_type, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM full_rows d
                                                      WHERE d.edge_type = f.edge_type)) AS n_exact_repeats
  FROM full_rows f GROUP BY edge_type)
SELECT t.edge_type, t.n_rows, t.n_null_endpoint,
       coalesce(n.n_nodes, 0) AS n_nodes, coalesce(p.n_pairs, 0) AS n_pairs,
       coalesce(p.n_self_loops, 0) AS n_self_loops,
       coalesce(p.max_multiplicity, 0) AS max_multiplicity,
       coalesce(r.n_exact_repeats, 0) AS n_exact_repeats
FROM totals t LEFT JOIN per_layer p USING (edge_type) LEFT JOIN nodes n USING (edge_type)
LEFT JOIN repeats r USING (edge_type)
"""

RECIPROCAL_PAIRS_BY_LAYER_SQL = """
WITH d AS (
  SELECT DISTINCT edge_type, from_node, to_node FROM interactions
  WHERE from_node <> to_node),
u AS (
  SELECT edge_type, least(from_node, to_node) AS a, greatest(from_node, to_node) AS b,
         count(*) AS dirs
  FROM d GROUP BY ALL)
SELECT edge_type, count(*) AS n_pairs, count(*) FILTER (WHERE dirs = 2) AS n_reciprocal
FROM u GROUP BY edge_type
"""

DROP_SELF_LOOPS_SQL = "SELECT * FROM interactions WHERE from_node <> to_node"

DEGREE_REFRESH_REPORT_SQL = f"""
WITH fresh AS (SELECT DISTINCT * FROM ({VALIDATED_INTERACTION_LOAD_SQL}) EXCEPT SELECT from_node, to_node, edge_type, ts FROM interactions),
old AS (SELECT to_node AS node, count(*) AS n FROM interactions WHERE to_node IS NOT NULL GROUP BY ALL),
merged AS (SELECT node, sum(n)::BIGINT AS n FROM (SELECT * FROM old UNION ALL SELECT to_node, 1 FROM fresh) GROUP BY ALL),
old_ranks AS (SELECT *, rank() OVER (ORDER BY n DESC) AS r FROM old),
new_ranks AS (SELECT *, rank() OVER (ORDER BY n DESC) AS r FROM merged)
SELECT node, coalesce(o.n, 0) AS in_before, m.n AS in_after, o.r AS rank_before, m.r AS rank_after
FROM new_ranks m LEFT JOIN old_ranks o USING (node) WHERE node IN (SELECT to_node FROM fresh)
"""
