"""Exact top-k search by inner product with a Voronoi join.

A bounded sample of vectors serves as pivots, and every vector joins the group of its
nearest pivot. Each group is summed up by its size and radius. From these summaries a query
gets a score that its k-th best match reaches for sure, and an upper bound per group; it is
sent only to groups whose bound reaches that score. Groups are cut into blocks, so a task
multiplies two matrices of bounded size however many vectors share a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from replygraph.operators.iteration import materialize
from replygraph.sources.tables import read_table

PIVOTS = 32
BLOCK_ROWS = 4096
TOP_K = 20
_MATCHES = ArrayType(StructType([StructField(n, LongType()) for n in ("query_id", "vec_id", "score")]))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Equally long lists as the rows of one matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _nearest(vector: Column, pivots: np.ndarray) -> Column:
    """The number of the nearest pivot and the distance to it, rounded up."""

    @F.arrow_udf("struct<cell:int,distance:double>")
    def nearest(vectors: pa.Array) -> pa.Array:
        rows = _matrix(vectors)
        squares = (rows**2).sum(1)[:, None] - 2 * rows @ pivots.T + (pivots**2).sum(1)
        cell = squares.argmin(1)
        distance = np.linalg.norm(rows - pivots[cell], axis=1) * (1 + 1e-9)
        return pa.StructArray.from_arrays([pa.array(cell.astype(np.int32)), pa.array(distance)], ["cell", "distance"])

    return nearest(vector)


def _cells_to_search(vector: Column, pivots: np.ndarray, radius: np.ndarray, size: np.ndarray, k: int) -> Column:
    """The groups that may hold one of a query's ``k`` best matches."""

    @F.arrow_udf(ArrayType(IntegerType()))
    def cells(vectors: pa.Array) -> pa.Array:
        rows = _matrix(vectors)
        middle, reach = rows @ pivots.T, np.linalg.norm(rows, axis=1)[:, None] * radius
        slack = 1e-9 * (np.abs(middle) + reach + 1)
        lowest, highest = middle - reach - slack, middle + reach + slack
        order = np.argsort(-lowest, axis=1)
        # Groups from the best sure score on, until they hold k vectors besides the query itself.
        enough = np.cumsum(size[order], axis=1) > k
        at = np.where(enough.any(1), enough.argmax(1), size.size - 1)
        sure = np.take_along_axis(lowest, np.take_along_axis(order, at[:, None], 1), 1)
        return pa.array([np.flatnonzero(row).astype(np.int32) for row in (highest >= sure) & (size > 0)], pa.list_(pa.int32()))

    return cells(vector)


def _best_of_block(queries: Column, vectors: Column, k: int) -> Column:
    """The ``k`` best matches in one block of vectors for each query of one block of queries."""

    @F.arrow_udf(_MATCHES)
    def best(queries: pa.Array, vectors: pa.Array) -> pa.Array:
        found = []
        for asked, held in zip(queries, vectors):
            asked, held = asked.values, held.values
            query_id, vec_id = (x.field("id").to_numpy(zero_copy_only=False) for x in (asked, held))
            score = _matrix(asked.field("vector")) @ _matrix(held.field("vector")).T
            score[query_id[:, None] == vec_id] = -np.inf
            # The vectors come by ascending id, which a stable sort keeps among equal scores.
            order = np.argsort(-score, axis=1, kind="stable")[:, :k]
            top = np.take_along_axis(score, order, 1)
            real = np.isfinite(top)
            rows = np.repeat(query_id, real.sum(1)), vec_id[order][real], top[real].astype(np.int64)
            found.append(pa.StructArray.from_arrays([pa.array(r) for r in rows], ["query_id", "vec_id", "score"]))
        ends = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.concat_arrays(found))

    return best(queries, vectors)


def _blocks(rows: DataFrame, name: str, sizes: np.ndarray) -> DataFrame:
    """``cell`` and arrays of at most about ``BLOCK_ROWS`` of its rows, by ascending id."""
    parts = F.get(F.array(*[F.lit(int(-(-n // BLOCK_ROWS)) or 1) for n in sizes]), F.col("cell"))
    return rows.groupBy("cell", F.pmod(F.xxhash64("id"), parts).alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("id", "vector"))).alias(name)).drop("part")


def top_matches(vectors: DataFrame, is_query: Column, k: int = TOP_K, n_pivots: int = PIVOTS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of each query, ties to smaller ids.

    ``vectors`` has ``id`` and ``vector``, an array of whole numbers; ``is_query`` tells which
    rows are queries. A query is not compared with rows of its own id. Rows take no part if the
    id, the vector or one of its components is null, or if the vector isn't as long as most.
    Fewer than ``k`` other vectors are all returned; an empty table gives no rows.
    """
    whole = vectors.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    length = whole.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    whole = whole.where(F.size("vector") == (length["length"] if length else 0))
    sample = whole.orderBy(F.xxhash64("id")).limit(n_pivots).select("vector").collect()
    pivots = np.unique(np.array([r["vector"] for r in sample] or [[0]], np.float64), axis=0)
    placed = materialize(whole.select("id", "vector", is_query.alias("asks"), _nearest(F.col("vector"), pivots).alias("at")))
    placed = placed.select("id", "vector", "asks", "at.*")
    size, radius, asking = np.zeros((3, len(pivots)))
    for row in placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("radius")).collect():
        size[row["cell"]], radius[row["cell"]] = row["n"], row["radius"]
    queries = materialize(placed.where("asks").select(
        "id", "vector", F.explode(_cells_to_search(F.col("vector"), pivots, radius, size, k)).alias("cell")))
    for row in queries.groupBy("cell").count().collect():
        asking[row["cell"]] = row["count"]
    # A query's copies compress to almost nothing in the files, by whose size Spark would broadcast them all.
    pairs = _blocks(queries, "queries", asking).hint("merge").join(_blocks(placed, "held", size), "cell")
    matches = pairs.select(F.explode(_best_of_block(F.col("queries"), F.col("held"), k)).alias("m")).select("m.*")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def most_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all ``embeddings``, in steps of 1/64."""
    table = read_table(spark, data_dir, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return top_matches(table.where(finite).select(F.col("vec_id").alias("id"), steps.alias("vector")), F.col("id") % 20 == 0)
