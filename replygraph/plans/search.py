"""Searches and friend recommendations from the seed sets over the interaction graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replygraph.operators import recommend as rec
from replygraph.operators import traversal as tr
from replygraph.operators.arrivals import earliest_arrivals
from replygraph.operators.backtest import yearly_hit_rates
from replygraph.operators.edges import COMMENT_ON_QUESTION, layer
from replygraph.operators.iteration import materialize
from replygraph.runtime import new_table_path
from replygraph.sources.sinks import write_table
from replygraph.sources.tables import read_interactions, read_seed_sets, seed_origins

# The standard request: seed set 1, comment-on-question layer, depth 2.
STANDARD_SET = 1
STANDARD_DEPTH = 2
BEST_PER_CANDIDATE = 10


def _comment_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return layer(read_interactions(spark, data_dir), COMMENT_ON_QUESTION).select("from_node", "to_node")


def standard_search(spark: SparkSession, data_dir: str) -> DataFrame:
    origins = seed_origins(read_seed_sets(spark, data_dir), STANDARD_SET)
    return tr.bfs(_comment_layer(spark, data_dir), origins, STANDARD_DEPTH)


def bfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest-path counts from seed set 1 over question comments, to depth 2."""
    return standard_search(spark, data_dir)


def bfs_as_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same search as one row per shortest path: ``node, depth``."""
    return standard_search(spark, data_dir).select(
        "node", "depth", F.explode(F.sequence(F.lit(1), "paths")).alias("_copy")
    ).drop("_copy")


def bfs_all_layers_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest-path counts from seed set 1 over all layers, up to depth 6."""
    origins = seed_origins(read_seed_sets(spark, data_dir), STANDARD_SET)
    edges = read_interactions(spark, data_dir).select("from_node", "to_node")
    return tr.bfs(edges, origins, 6)


def bfs_level_sizes_per_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every seed set, an independent search to depth 3, summarised per depth."""
    seeds = read_seed_sets(spark, data_dir)
    reached = tr.bfs(_comment_layer(spark, data_dir), seeds, 3, by=("set_id",))
    return tr.level_sizes(reached, by=("set_id",))


def time_respecting_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom something that starts at each seed set could reach forward in time, and when at the earliest."""
    return earliest_arrivals(read_interactions(spark, data_dir), read_seed_sets(spark, data_dir))


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pairs recommended at each year's start commented on each other's questions in that year."""
    return yearly_hit_rates(layer(read_interactions(spark, data_dir), COMMENT_ON_QUESTION), read_seed_sets(spark, data_dir))


def multi_path_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-2 nodes of the standard search with at least two shortest paths."""
    return rec.multi_path_nodes(standard_search(spark, data_dir))


def standard_candidates(spark: SparkSession, data_dir: str) -> rec.Candidates:
    """Seed set 1's candidates and the question comments among them."""
    return rec.Candidates(rec.candidates(standard_search(spark, data_dir)), _comment_layer(spark, data_dir))


def friend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed recommendations among seed set 1's candidates, written as a table."""
    return write_table(standard_candidates(spark, data_dir).recommendations(), new_table_path(spark, "friend_recommendations"))


def friend_recommendations_either_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations that exclude pairs linked in either direction."""
    return standard_candidates(spark, data_dir).recommendations(either_direction=True)


def recommend_per_seed_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommendation job for every seed set, each search independent."""
    by = ("set_id",)
    seeds = read_seed_sets(spark, data_dir)
    comments = _comment_layer(spark, data_dir)
    reached = tr.bfs(comments, seeds, STANDARD_DEPTH, by=by)
    return rec.recommend(rec.candidates(reached, by=by), comments, by=by)


def recommendation_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations each candidate of seed set 1 sends and receives."""
    return standard_candidates(spark, data_dir).fanout()


def recommendation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every seed set's recommendations, scored by shared contacts and ranked per candidate.

    Each candidate's ten best are also written as a table.
    """
    by = ("set_id",)
    comments = _comment_layer(spark, data_dir)
    reached = tr.bfs(comments, read_seed_sets(spark, data_dir), STANDARD_DEPTH, by=by)
    scored = materialize(rec.scored_recommendations(reached, comments, by))
    write_table(scored.where(F.col("rank") <= BEST_PER_CANDIDATE), new_table_path(spark, "best_recommendations"))
    return scored


# DuckDB statements. The search is unrolled for its two levels.
_CQ = "(SELECT from_node, to_node FROM interactions WHERE edge_type = 'comment-on-question')"

BFS_SQL = f"""
WITH d0 AS (SELECT node, count(*) AS paths FROM seed_sets WHERE set_id = 1 GROUP BY node),
s1 AS (SELECT e.to_node AS node, sum(d0.paths) AS paths FROM d0 JOIN {_CQ} e ON e.from_node = d0.node
       GROUP BY e.to_node),
d1 AS (SELECT * FROM s1 WHERE node IS NULL OR node NOT IN (SELECT node FROM d0)),
s2 AS (SELECT e.to_node AS node, sum(d1.paths) AS paths FROM d1 JOIN {_CQ} e ON e.from_node = d1.node
       GROUP BY e.to_node),
d2 AS (SELECT * FROM s2 WHERE node IS NULL OR
       (node NOT IN (SELECT node FROM d0) AND node NOT IN (SELECT node FROM d1 WHERE node IS NOT NULL)))
SELECT node, CAST(0 AS INTEGER) AS depth, CAST(paths AS BIGINT) AS paths FROM d0
UNION ALL SELECT node, 1, CAST(paths AS BIGINT) FROM d1
UNION ALL SELECT node, 2, CAST(paths AS BIGINT) FROM d2
"""

BFS_AS_BAG_SQL = f"SELECT node, depth FROM ({BFS_SQL}) b, range(b.paths) r"

MULTI_PATH_NODES_SQL = f"SELECT node, paths FROM ({BFS_SQL}) WHERE depth = 2 AND paths >= 2"

_CANDS = f"(SELECT node FROM ({BFS_SQL}) WHERE depth = 2 AND paths >= 2 AND node IS NOT NULL)"

FRIEND_RECOMMENDATIONS_SQL = f"""
SELECT a.node AS from_node, b.node AS to_node FROM {_CANDS} a, {_CANDS} b
WHERE a.node <> b.node
  AND NOT EXISTS (SELECT 1 FROM {_CQ} e WHERE e.from_node = a.node AND e.to_node = b.node)
"""

FRIEND_RECOMMENDATIONS_EITHER_DIRECTION_SQL = f"""
SELECT from_node, to_node FROM ({FRIEND_RECOMMENDATIONS_SQL}) r
WHERE NOT EXISTS (SELECT 1 FROM {_CQ} e WHERE e.from_node = r.to_node AND e.to_node = r.from_node)
"""

RECOMMENDATION_FANOUT_SQL = f"""
SELECT c.node,
       (SELECT count(*) FROM ({FRIEND_RECOMMENDATIONS_SQL}) r WHERE r.from_node = c.node) AS n_out,
       (SELECT count(*) FROM ({FRIEND_RECOMMENDATIONS_SQL}) r WHERE r.to_node = c.node) AS n_in
FROM {_CANDS} c
"""

BFS_LEVEL_SIZES_PER_SET_SQL = f"""
WITH d0 AS (SELECT set_id, node, count(*) AS paths FROM seed_sets GROUP BY set_id, node),
s1 AS (SELECT d0.set_id, e.to_node AS node, sum(d0.paths) AS paths
       FROM d0 JOIN {_CQ} e ON e.from_node = d0.node GROUP BY ALL),
d1 AS (SELECT * FROM s1 WHERE node IS NOT NULL AND NOT EXISTS
       (SELECT 1 FROM d0 WHERE d0.set_id = s1.set_id AND d0.node = s1.node)),
s2 AS (SELECT d1.set_id, e.to_node AS node, sum(d1.paths) AS paths
       FROM d1 JOIN {_CQ} e ON e.from_node = d1.node GROUP BY ALL),
d2 AS (SELECT * FROM s2 WHERE node IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM d0 WHERE d0.set_id = s2.set_id AND d0.node = s2.node)
       AND NOT EXISTS (SELECT 1 FROM d1 WHERE d1.set_id = s2.set_id AND d1.node = s2.node)),
s3 AS (SELECT d2.set_id, e.to_node AS node, sum(d2.paths) AS paths
       FROM d2 JOIN {_CQ} e ON e.from_node = d2.node GROUP BY ALL),
d3 AS (SELECT * FROM s3 WHERE node IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM d0 WHERE d0.set_id = s3.set_id AND d0.node = s3.node)
       AND NOT EXISTS (SELECT 1 FROM d1 WHERE d1.set_id = s3.set_id AND d1.node = s3.node)
       AND NOT EXISTS (SELECT 1 FROM d2 WHERE d2.set_id = s3.set_id AND d2.node = s3.node)),
lv AS (SELECT set_id, 0 AS depth, node, paths FROM d0 UNION ALL SELECT set_id, 1, node, paths FROM d1
       UNION ALL SELECT set_id, 2, node, paths FROM d2 UNION ALL SELECT set_id, 3, node, paths FROM d3)
SELECT set_id, CAST(depth AS INTEGER) AS depth, count(*) AS n_nodes, CAST(sum(paths) AS BIGINT) AS n_paths
FROM lv GROUP BY set_id, depth
"""


def _unrolled_bfs_sql(edges: str, depth: int) -> str:
    """DuckDB statement of a search from seed set 1 over ``edges``, ``depth`` levels unrolled."""
    ctes = ["d0 AS (SELECT node, count(*) AS paths FROM seed_sets WHERE set_id = 1 GROUP BY node)"]
    for d in range(1, depth + 1):
        seen = " AND ".join(f"NOT EXISTS (SELECT 1 FROM d{k} WHERE d{k}.node = s{d}.node)" for k in range(d))
        ctes.append(f"s{d} AS (SELECT e.to_node AS node, sum(p.paths) AS paths FROM d{d - 1} p "
                    f"JOIN {edges} e ON e.from_node = p.node GROUP BY e.to_node)")
        ctes.append(f"d{d} AS (SELECT * FROM s{d} WHERE node IS NULL OR ({seen}))")
    levels = " UNION ALL ".join(
        f"SELECT node, CAST({d} AS INTEGER) AS depth, CAST(paths AS BIGINT) AS paths FROM d{d}"
        for d in range(depth + 1))
    return f"WITH {', '.join(ctes)} {levels}"


BFS_ALL_LAYERS_DEEP_SQL = _unrolled_bfs_sql("(SELECT from_node, to_node FROM interactions)", 6)

_CANDIDATES_PER_SET = f"""
WITH d0 AS (SELECT set_id, node, count(*) AS paths FROM seed_sets GROUP BY set_id, node),
s1 AS (SELECT d0.set_id, e.to_node AS node, sum(d0.paths) AS paths
       FROM d0 JOIN {_CQ} e ON e.from_node = d0.node GROUP BY ALL),
d1 AS (SELECT * FROM s1 WHERE node IS NOT NULL AND NOT EXISTS
       (SELECT 1 FROM d0 WHERE d0.set_id = s1.set_id AND d0.node = s1.node)),
s2 AS (SELECT d1.set_id, e.to_node AS node, sum(d1.paths) AS paths
       FROM d1 JOIN {_CQ} e ON e.from_node = d1.node GROUP BY ALL),
c AS (SELECT set_id, node, CAST(paths AS BIGINT) AS paths FROM s2 WHERE node IS NOT NULL AND paths >= 2
       AND NOT EXISTS (SELECT 1 FROM d0 WHERE d0.set_id = s2.set_id AND d0.node = s2.node)
       AND NOT EXISTS (SELECT 1 FROM d1 WHERE d1.set_id = s2.set_id AND d1.node = s2.node))
"""

RECOMMEND_PER_SEED_SET_SQL = f"""{_CANDIDATES_PER_SET}
SELECT a.set_id, a.node AS from_node, b.node AS to_node
FROM c a JOIN c b ON a.set_id = b.set_id AND a.node <> b.node
WHERE NOT EXISTS (SELECT 1 FROM {_CQ} e WHERE e.from_node = a.node AND e.to_node = b.node)
"""

RECOMMENDATION_SCORES_SQL = f"""{_CANDIDATES_PER_SET},
m AS (SELECT from_node AS node, to_node AS other FROM {_CQ} WHERE from_node <> to_node
      UNION SELECT to_node, from_node FROM {_CQ} WHERE from_node <> to_node),
r AS (SELECT a.set_id, a.node AS from_node, b.node AS to_node, b.paths
      FROM c a JOIN c b ON a.set_id = b.set_id AND a.node <> b.node
      WHERE NOT EXISTS (SELECT 1 FROM {_CQ} e WHERE e.from_node = a.node AND e.to_node = b.node)),
k AS (SELECT x.node AS from_node, y.node AS to_node, count(*) AS shared FROM m x JOIN m y ON x.other = y.other
      WHERE x.node IN (SELECT node FROM c) AND y.node IN (SELECT node FROM c) GROUP BY ALL)
SELECT set_id, from_node, to_node, coalesce(shared, 0) AS shared, paths,
       row_number() OVER (PARTITION BY set_id, from_node ORDER BY coalesce(shared, 0) DESC, paths DESC, to_node) AS rank
FROM r LEFT JOIN k USING (from_node, to_node)
"""

RECOMMENDATION_BACKTEST_SQL = """
WITH comments AS (
  SELECT from_node AS a, to_node AS b, year(ts) AS y FROM interactions WHERE edge_type = 'comment-on-question'),
cuts AS (SELECT * FROM (SELECT DISTINCT set_id FROM seed_sets), (SELECT DISTINCT y AS year FROM comments)),
d0 AS (SELECT set_id, year, node, count(*) AS paths FROM seed_sets JOIN cuts USING (set_id) GROUP BY ALL),
d1 AS (SELECT set_id, year, b AS node, sum(paths) AS paths FROM d0 JOIN comments ON a = node AND y < year
       WHERE b IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d0 o WHERE o.set_id = d0.set_id AND o.year = d0.year AND o.node = b) GROUP BY ALL),
d2 AS (SELECT set_id, year, b AS node, sum(paths) AS paths FROM d1 JOIN comments ON a = node AND y < year
       WHERE b IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d0 o WHERE o.set_id = d1.set_id AND o.year = d1.year AND o.node = b)
         AND NOT EXISTS (SELECT 1 FROM d1 o WHERE o.set_id = d1.set_id AND o.year = d1.year AND o.node = b) GROUP BY ALL),
found AS (SELECT set_id, year, node FROM d2 WHERE paths >= 2),
pairs AS (SELECT set_id, year, p.node AS a, q.node AS b FROM found p JOIN found q USING (set_id, year) WHERE p.node <> q.node),
recommended AS (SELECT * FROM pairs WHERE NOT EXISTS (SELECT 1 FROM comments c WHERE c.a = pairs.a AND c.b = pairs.b AND c.y < year)),
hits AS (SELECT set_id, year, count(*) AS n, count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM comments c WHERE c.a = recommended.a AND c.b = recommended.b AND c.y = year)) AS hits FROM recommended GROUP BY ALL)
SELECT set_id, year, coalesce(n, 0) AS n_recommended, coalesce(hits, 0) AS n_hits, hits / n AS hit_rate
FROM cuts LEFT JOIN hits USING (set_id, year)
"""
