"""Searches in which time matters: whom something reaches if it only travels forward in time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replygraph.operators.edges import complete_edges
from replygraph.operators.iteration import materialize, materialize_observed, sized_broadcast
from replygraph.operators.skew import Salted, salt_edges

#: Sets searched for at once: each has a column, so one pass over the edges serves them all.
SETS_AT_ONCE = 32
# Earlier than any row: origins hold the item from the start.
_ALWAYS = -(2**63)


def _arrivals(edges: Salted, origins: DataFrame, n_sets: int) -> DataFrame:
    """``node, t0, t1, ...``: when each node first holds each set's item, in microseconds.

    A node's time is corrected as long as an earlier way is found. Only nodes whose time has
    just improved are looked at again, and only for the sets in which it has.
    """
    times, news = [f"t{i}" for i in range(n_sets)], [f"n{i}" for i in range(n_sets)]
    first = origins.groupBy("node").agg(*[F.min(F.when(F.col("slot") == i, F.lit(_ALWAYS))).alias(t) for i, t in enumerate(times)])
    state, size = materialize_observed(first.select("*", *[F.col(t).alias(n) for t, n in zip(times, news)]), changed=F.count(F.lit(1)))
    while size["changed"]:
        changed = reduce(lambda a, b: a | b, [F.col(n).isNotNull() for n in news])
        front = edges.spread(state.where(changed).select(F.col("node").alias("from_node"), *news), "from_node")
        front = sized_broadcast(front, size["changed"] + edges.n_hot * edges.buckets, otherwise="shuffle_hash")
        steps = edges.edges.join(front, ["from_node", "salt"]).groupBy(F.col("to_node").alias("node")).agg(
            *[F.min(F.when(F.col("at") > F.col(n), F.col("at"))).alias(f"s{n}") for n in news])
        merged = state.drop(*news).join(steps, "node", "full")
        earlier = [F.when(F.col(f"s{n}") < F.coalesce(t, F.lit(2**63 - 1)), F.col(f"s{n}")).alias(n) for t, n in zip(times, news)]
        state, size = materialize_observed(merged.select("node", *[F.least(t, f"s{n}").alias(t) for t, n in zip(times, news)], *earlier),
                                           changed=F.count_if(changed))
    return state.select("node", *times)


def earliest_arrivals(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """``set_id, node, reached_ts`` of every node that each set's ``origins`` (``set_id, node``) reach.

    A row passes the item on at its ``ts`` if its source got it strictly before. Origins hold it from
    the start and have no time. Rows with a null end pass nothing on; rows with a null set or origin are left out.
    """
    origins = materialize(origins.select("set_id", "node").dropna().distinct())
    # One row per search request, which are few beside the users.
    sets = materialize(origins.select("set_id").distinct().withColumn("number", F.row_number().over(Window.orderBy("set_id")) - 1))
    # Dealt out by source once, so that a round moves only the nodes it looks at and never the edges.
    edges = salt_edges(complete_edges(edges).select("from_node", "to_node", F.unix_micros("ts").alias("at")))
    found = []
    for lo in range(0, sets.count(), SETS_AT_ONCE):
        some = sets.where(F.col("number").between(lo, lo + SETS_AT_ONCE - 1)).withColumn("slot", F.col("number") - lo)
        n_sets = some.count()
        times = _arrivals(edges, origins.join(F.broadcast(some), "set_id").select("node", "slot"), n_sets)
        each = times.select("node", F.posexplode(F.array(*[f"t{i}" for i in range(n_sets)])).alias("slot", "at")).where("at IS NOT NULL")
        found.append(each.join(F.broadcast(some), "slot").select("set_id", "node", F.when(F.col("at") > _ALWAYS, F.timestamp_micros("at")).alias("reached_ts")))
    edges.unpersist()
    return reduce(DataFrame.union, found) if found else origins.withColumn("reached_ts", F.lit(None).cast("timestamp"))
