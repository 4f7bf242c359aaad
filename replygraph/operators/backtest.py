"""Past friend recommendations held against what happened in the following year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replygraph.functions.calendar import utc_day
from replygraph.operators.edges import complete_edges
from replygraph.operators.iteration import materialize

_CUT = ["set_id", "year"]


def _step(front: DataFrame, edges: DataFrame) -> DataFrame:
    """Targets of a frontier ``set_id, year, node, paths`` over the edges from before each year."""
    steps = edges.join(front, (F.col("from_node") == F.col("node")) & (F.col("since") < F.col("year")))
    return steps.groupBy(*_CUT, F.col("to_node").alias("node")).agg(F.sum(F.col("paths") * F.col("times")).alias("paths"))


def yearly_hit_rates(comments: DataFrame, origins: DataFrame) -> DataFrame:
    """``set_id, year, n_recommended, n_hits, hit_rate`` for each set and year with comments.

    For each year the candidates are the nodes at depth 2 that at least two shortest paths reach
    over earlier rows. Every ordered pair of candidates without an earlier row is recommended, and is a hit if it has
    one in that year. One search serves all years: an edge counts from the year after its own, so later
    rows can't change an earlier year. Pairs are counted, not listed: of a year's candidates, those whose
    first row is older aren't recommended, and those whose first row falls in the year are hits.
    """
    dated = comments.withColumn("since", F.year(utc_day("ts")))
    years = dated.select(F.col("since").alias("year")).distinct()
    edges = materialize(complete_edges(dated).groupBy("from_node", "to_node", "since").agg(F.count(F.lit(1)).alias("times")))
    # Requests and calendar years are both few.
    cuts = materialize(origins.select("set_id").distinct().crossJoin(years))
    listed = origins.where(F.col("node").isNotNull()).groupBy("set_id", "node").agg(F.count(F.lit(1)).alias("paths"))
    start = materialize(listed.join(cuts, "set_id").select(*_CUT, "node", "paths"))
    near = materialize(_step(start, edges).join(start, [*_CUT, "node"], "left_anti"))
    far = _step(near, edges).join(start.select(*_CUT, "node").union(near.select(*_CUT, "node")), [*_CUT, "node"], "left_anti")
    candidates = materialize(far.where("paths >= 2").select(*_CUT, "node"))

    first = edges.where("from_node <> to_node").groupBy("from_node", "to_node").agg(F.min("since").alias("since"))
    linked = first.join(candidates.withColumnRenamed("node", "from_node"), "from_node").where("since <= year")
    linked = linked.join(candidates.withColumnRenamed("node", "to_node"), [*_CUT, "to_node"]).groupBy(*_CUT).agg(
        F.count_if(F.col("since") < F.col("year")).alias("n_linked"), F.count_if(F.col("since") == F.col("year")).alias("n_hits"))
    sizes = candidates.groupBy(*_CUT).agg(F.count(F.lit(1)).alias("n"))
    counts = cuts.join(sizes, _CUT, "left").join(linked, _CUT, "left").na.fill(0, ["n", "n_linked", "n_hits"])
    counts = counts.withColumn("n_recommended", F.col("n") * (F.col("n") - 1) - F.col("n_linked"))
    return counts.select(*_CUT, "n_recommended", "n_hits", F.try_divide("n_hits", "n_recommended").alias("hit_rate"))
