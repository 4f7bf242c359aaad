"""Time-based views of the interaction table: calendar activity, pair and user spans,
and re-delivered rows.

Every row counts by its own ``ts``, so late-arriving rows land in the period
they describe. Calendar buckets are UTC whatever the session time zone.
Distinct counts are written as two partial aggregations (by bucket and user,
then by bucket) rather than ``count(DISTINCT ...)`` over several columns, so
no expand step multiplies the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replygraph.functions.calendar import utc_day, utc_month
from replygraph.operators.edges import both_ends


def _layer_bit():
    label = F.col("edge_type")
    return (F.when(label == "answer", 1).when(label == "comment-on-question", 2)
            .when(label == "comment-on-answer", 4).otherwise(8))


def monthly_layer_activity(edges: DataFrame) -> DataFrame:
    """Per UTC month and layer: rows, distinct actors and distinct targets."""
    ends = both_ends(edges.withColumn("month", utc_month("ts")), "month", "edge_type")
    per_user = ends.groupBy("month", "edge_type", "node").agg(
        F.max("acting").alias("acts"), (1 - F.min("acting")).alias("gets"), F.sum("acting").alias("rows"))
    real = F.col("node").isNotNull().cast("long")
    return per_user.groupBy("month", "edge_type").agg(
        F.sum("rows").cast("long").alias("n_rows"),
        F.sum(F.col("acts") * real).cast("long").alias("n_actors"),
        F.sum(F.col("gets") * real).cast("long").alias("n_targets"),
    )


def daily_active_users(edges: DataFrame) -> DataFrame:
    """Per UTC day: distinct acting, receiving and active (either end) users."""
    ends = both_ends(edges.withColumn("day", utc_day("ts")), "day")
    per_user = ends.groupBy("day", "node").agg(F.max("acting").alias("acts"), (1 - F.min("acting")).alias("gets"))
    real = F.col("node").isNotNull().cast("long")
    return per_user.groupBy("day").agg(
        F.sum(F.col("acts") * real).cast("long").alias("n_acting"),
        F.sum(F.col("gets") * real).cast("long").alias("n_receiving"),
        F.sum(real).cast("long").alias("n_active"),
    )


def pair_history(edges: DataFrame) -> DataFrame:
    """Per ordered pair (self-loops kept): first and last ts, rows, distinct layers."""
    rows = edges.where(F.col("from_node").isNotNull() & F.col("to_node").isNotNull())
    grouped = rows.groupBy("from_node", "to_node").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_rows"),
        F.bit_or(_layer_bit()).alias("_layers"))
    return grouped.select("from_node", "to_node", "first_ts", "last_ts", "n_rows",
                          F.bit_count("_layers").cast("int").alias("n_layers"))


def user_activity_span(edges: DataFrame) -> DataFrame:
    """Per non-null user: first and last ts at either end, acting and receiving rows."""
    ends = both_ends(edges, "ts").where(F.col("node").isNotNull())
    return ends.groupBy("node").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.sum("acting").cast("long").alias("n_acting"), F.sum(1 - F.col("acting")).cast("long").alias("n_receiving"))


def duplicate_rows(edges: DataFrame) -> DataFrame:
    """Full rows occurring at least twice (nulls equal), with ``n_copies``."""
    cols = ["from_node", "to_node", "edge_type", "ts"]
    return edges.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") >= 2)


def dedup(edges: DataFrame) -> DataFrame:
    """One row per distinct full row; parallel edges with different ts all stay."""
    return edges.select("from_node", "to_node", "edge_type", "ts").distinct()


def cohort_retention(edges: DataFrame) -> DataFrame:
    """Of the users who first acted in a month (UTC), how many act in each later month.

    Returns ``cohort, months_after, cohort_size, n_active, share``. A user's months are few,
    so one grouping by user finds both the first and all others.
    """
    users = edges.where(F.col("from_node").isNotNull()).groupBy("from_node").agg(F.collect_set(utc_month("ts")).alias("months"))
    active = users.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    after = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = active.groupBy("cohort", after.cast("int").alias("months_after")).agg(F.count(F.lit(1)).alias("n_active"))
    size = F.max(F.when(F.col("months_after") == 0, F.col("n_active"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).select(
        "cohort", "months_after", "cohort_size", "n_active", (F.col("n_active") / F.col("cohort_size")).alias("share"))


def answer_follow_ups(edges: DataFrame) -> DataFrame:
    """Per answerer: how often the asker later comments back on either layer, and how soon.

    Returns ``node, n_answers, n_followed, n_then_ca, n_then_cq, share, mean_wait_s``. Rows of
    a pair at the same time are counted together first, so that busy pairs stay small; one
    pass from the latest time back then knows the next comment after every answer.
    """
    answer = F.col("edge_type") == "answer"
    time = F.unix_micros("ts")
    moments = edges.where("from_node != to_node").groupBy(
        F.when(answer, F.col("from_node")).otherwise(F.col("to_node")).alias("node"),
        F.when(answer, F.col("to_node")).otherwise(F.col("from_node")).alias("asker"), time.alias("at"),
    ).agg(
        F.count_if(answer).alias("n"),
        F.max(F.when(F.col("edge_type") == "comment-on-answer", time)).alias("ca"),
        F.max(F.when(F.col("edge_type") == "comment-on-question", time)).alias("cq"),
    )
    later = Window.partitionBy("node", "asker").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    answers = moments.select("node", "at", "n", F.min("ca").over(later).alias("ca"), F.min("cq").over(later).alias("cq")).where("n > 0")
    wait = (F.least("ca", "cq") - F.col("at")) / 1_000_000

    def answers_with(comment):
        return F.sum(F.when(comment.isNotNull(), F.col("n")).otherwise(0))

    return answers.groupBy("node").agg(
        F.sum("n").alias("n_answers"), answers_with(wait).alias("n_followed"), answers_with(F.col("ca")).alias("n_then_ca"),
        answers_with(F.col("cq")).alias("n_then_cq"), F.sum(wait * F.col("n")).alias("_waited"),
    ).select("node", "n_answers", "n_followed", "n_then_ca", "n_then_cq", (F.col("n_followed") / F.col("n_answers")).alias("share"),
             F.try_divide("_waited", "n_followed").alias("mean_wait_s"))
