"""Salting for joins where one key holds a large share of an edge table.

A hot source (one actor in a tenth of all rows) would put all its edges in one
join partition. Its edges are spread over ``buckets`` salts by a hash of the
target, and the few rows joined to them on the other side (a rank, a frontier
entry) are replicated once per salt. Ordinary keys keep salt 0 and are not
replicated. The salted edge table is hash-partitioned on ``(key, salt)``, sorted and
persisted, so iterative joins only move and sort the small side each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replygraph.operators.iteration import keep, materialize_observed, sized_broadcast

# A key with more rows than this is split over salt buckets.
HOT_KEY_ROWS = 50_000
HOT_KEY_CONF = "spark.replygraph.hotKeyRows"
SALT_BUCKETS = 32


class Salted:
    """A persisted, salted edge table and the table of its hot keys."""

    def __init__(self, edges: DataFrame, hot: DataFrame, n_hot: int, key: str, by: tuple[str, ...], buckets: int):
        self.edges, self.hot, self.n_hot = edges, hot, n_hot
        self.key, self.by, self.buckets = key, by, buckets

    def spread(self, side: DataFrame, side_key: str) -> DataFrame:
        """``side`` with a ``salt`` column: rows of hot keys once per bucket, others with 0."""
        if self.n_hot == 0:
            return side.withColumn("salt", F.lit(0))
        hot = sized_broadcast(self.hot.withColumnRenamed(self.key, side_key), self.n_hot)
        marked = side.join(hot, [*self.by, side_key], "left")
        salts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(self.buckets - 1))).otherwise(F.array(F.lit(0)))
        return marked.select(*[c for c in side.columns], F.explode(salts).alias("salt"))

    def unpersist(self) -> None:
        self.edges.unpersist()


def _split_hot(edges: DataFrame, key: str, spread_by: str, by: tuple[str, ...], threshold: int | None, buckets: int) -> Salted:
    """``edges`` with a ``salt`` column, not persisted yet; hot keys are counted right away."""
    if threshold is None:
        threshold = int(edges.sparkSession.conf.get(HOT_KEY_CONF, str(HOT_KEY_ROWS)))
    hot, stats = materialize_observed(
        edges.groupBy(*by, key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > threshold)
        .select(*by, key, F.lit(True).alias("_hot")),
        n=F.count(F.lit(1)),
    )
    n_hot = stats["n"] or 0
    if n_hot:
        marked = edges.join(sized_broadcast(hot, n_hot), [*by, key], "left")
        salt = F.when(F.col("_hot"), F.pmod(F.xxhash64(spread_by), F.lit(buckets))).otherwise(F.lit(0))
        salted = marked.select(*edges.columns, salt.cast("int").alias("salt"))
    else:
        salted = edges.withColumn("salt", F.lit(0))
    return Salted(salted, hot, n_hot, key, by, buckets)


def salt_edges(edges: DataFrame, key: str = "from_node", spread_by: str = "to_node", by: tuple[str, ...] = (),
               threshold: int | None = None, buckets: int = SALT_BUCKETS) -> Salted:
    """Salt the rows of keys with more than ``threshold`` rows; persist partitioned and sorted by key and salt.

    ``threshold`` defaults to the session setting ``spark.replygraph.hotKeyRows``.
    """
    salted = _split_hot(edges, key, spread_by, tuple(by), threshold, buckets)
    n_parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A salt that is always 0 drops out of the joins, which then find the edges in place only without it.
    dealt_by = [*salted.by, key, "salt"] if salted.n_hot else [*salted.by, key]
    salted.edges = keep(salted.edges.repartition(n_parts, *dealt_by).sortWithinPartitions(*dealt_by))
    return salted


def join_split(edges: DataFrame, side: DataFrame, key: str, spread_by: str, how: str = "inner") -> DataFrame:
    """Join ``edges`` to ``side``, which has one row per ``key``, so that a hot key's rows go to many tasks.

    For a single join: nothing stays persisted. A null key matches nothing.
    """
    salted = _split_hot(edges, key, spread_by, (), None, SALT_BUCKETS)
    if not salted.n_hot:
        return edges.join(side, key, how)
    return salted.edges.join(salted.spread(side, key), [key, "salt"], how).drop("salt")
