"""Calendar activity, pair and user histories, and re-delivered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replygraph.operators import temporal as tm
from replygraph.runtime import new_table_path
from replygraph.sources.sinks import write_table
from replygraph.sources.tables import read_interactions


def monthly_layer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct participants per UTC month and layer."""
    return tm.monthly_layer_activity(read_interactions(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct acting, receiving and active users per UTC day."""
    return tm.daily_active_users(read_interactions(spark, data_dir))


def pair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last interaction, rows and layers per ordered pair."""
    return tm.pair_history(read_interactions(spark, data_dir))


def user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first and last interaction and acting/receiving rows."""
    return tm.user_activity_span(read_interactions(spark, data_dir))


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered more than once, with their number of copies."""
    return tm.duplicate_rows(read_interactions(spark, data_dir))


def dedup_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interaction table without re-delivered rows, written out."""
    return write_table(tm.dedup(read_interactions(spark, data_dir)), new_table_path(spark, "interactions_dedup"))


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each starting month still act in later months."""
    return tm.cohort_retention(read_interactions(spark, data_dir))


def layer_transition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often, and how soon, an asker comments after a user's answer."""
    return tm.answer_follow_ups(read_interactions(spark, data_dir))


MONTHLY_LAYER_ACTIVITY_SQL = """
SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month, edge_type, count(*) AS n_rows,
       count(DISTINCT from_node) AS n_actors, count(DISTINCT to_node) AS n_targets
FROM interactions GROUP BY ALL
"""

DAILY_ACTIVE_USERS_SQL = """
WITH d AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, from_node, to_node FROM interactions)
SELECT day, count(DISTINCT from_node) AS n_acting, count(DISTINCT to_node) AS n_receiving,
       (SELECT count(DISTINCT n) FROM (SELECT from_node AS n FROM d x WHERE x.day = d.day
                                       UNION ALL SELECT to_node FROM d x WHERE x.day = d.day)) AS n_active
FROM d GROUP BY day
"""

PAIR_HISTORY_SQL = """
SELECT from_node, to_node, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows,
       CAST(count(DISTINCT edge_type) AS INTEGER) AS n_layers
FROM interactions WHERE from_node IS NOT NULL AND to_node IS NOT NULL GROUP BY ALL
"""

USER_ACTIVITY_SPAN_SQL = """
WITH e AS (SELECT from_node AS node, ts, 1 AS a, 0 AS g FROM interactions
           UNION ALL SELECT to_node, ts, 0, 1 FROM interactions)
SELECT node, min(ts) AS first_ts, max(ts) AS last_ts, CAST(sum(a) AS BIGINT) AS n_acting,
       CAST(sum(g) AS BIGINT) AS n_receiving
FROM e WHERE node IS NOT NULL GROUP BY node
"""

DUPLICATE_ROW_REPORT_SQL = """
SELECT from_node, to_node, edge_type, ts, count(*) AS n_copies FROM interactions
GROUP BY ALL HAVING count(*) >= 2
"""

DEDUP_INTERACTIONS_SQL = "SELECT DISTINCT from_node, to_node, edge_type, ts FROM interactions"

MONTHLY_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT from_node AS node, CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month
           FROM interactions WHERE from_node IS NOT NULL),
f AS (SELECT node, min(month) AS cohort FROM a GROUP BY node),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_after, cohort_size, count(*) AS n_active,
       count(*) / cohort_size AS share
FROM a JOIN f USING (node) JOIN s USING (cohort) GROUP BY cohort, month, cohort_size
"""

LAYER_TRANSITION_PROFILE_SQL = """
WITH e AS (SELECT *, row_number() OVER () AS id FROM interactions WHERE from_node <> to_node),
a AS (SELECT a.id, a.from_node AS node, a.ts, min(c.ts) FILTER (c.edge_type = 'comment-on-answer') AS ca,
             min(c.ts) FILTER (c.edge_type = 'comment-on-question') AS cq
      FROM e a LEFT JOIN e c ON c.from_node = a.to_node AND c.to_node = a.from_node AND c.ts > a.ts AND c.edge_type <> 'answer'
      WHERE a.edge_type = 'answer' GROUP BY ALL)
SELECT node, count(*) AS n_answers, count(least(ca, cq)) AS n_followed, count(ca) AS n_then_ca, count(cq) AS n_then_cq,
       count(least(ca, cq)) / count(*) AS share, avg(epoch(least(ca, cq)) - epoch(ts)) AS mean_wait_s
FROM a GROUP BY node
"""
