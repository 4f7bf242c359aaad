"""Shared handling of loop state for iterative operators (searches, ranks, labels).

Loop state is written each round as a table in the shared checkpoint folder
(``spark.checkpoint.dir``) and read back, which cuts the lineage so plans stay
the same size at any depth and a lost executor only recomputes the current
round. Loop-invariant inputs (edge tables) are
persisted once and released by the operator that persisted them.
"""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from replygraph.runtime import broadcast_row_limit, checkpoint_dir


# State folders written by this process, the only ones ``discard`` may delete.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _state_path(df: DataFrame) -> str:
    return f"{checkpoint_dir(df.sparkSession).rstrip('/')}/state/{uuid.uuid4().hex}"


def discard(table: DataFrame) -> None:
    """Delete the folder of a state table written by :func:`materialize` in this run,
    once a later round has superseded it. Other tables are left alone."""
    path = _written.pop(table, None)
    if path is None:
        return
    spark = table.sparkSession
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the checkpoint folder and return the table read back.

    A written table has no lineage at all, whereas a checkpointed DataFrame
    keeps its origin plan; loops that refer to the previous round twice would
    otherwise retain a plan that doubles every round.
    """
    return materialize_observed(df)[0]


def materialize_observed(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Materialise ``df`` (see :func:`materialize`) and compute aggregate ``metrics``
    over it in the same job.

    Loop control (frontier sizes, overflow flags, largest change) is read from
    the observation, so a round costs one job instead of a write plus
    separate counting jobs.
    """
    path = _state_path(df)
    if metrics:
        observation = Observation(f"round-{uuid.uuid4().hex}")
        df.observe(observation, *[m.alias(name) for name, m in metrics.items()]).write.parquet(path)
        values = observation.get
    else:
        df.write.parquet(path)
        values = {}
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table, values


def keep(df: DataFrame) -> DataFrame:
    """Persist a loop-invariant table in memory, spilling to disk."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def sized_broadcast(df: DataFrame, n_rows: int, otherwise: str = "merge") -> DataFrame:
    """Mark ``df`` for broadcast when its counted size is within the session limit, else for a shuffle.

    The driver holds every broadcast table whole, so a row of more than four columns counts as
    several. Left alone, Spark would go by the size of the compressed files and still
    broadcast a large table that compresses well. ``otherwise`` names the join hint for a shuffle.
    """
    fits = n_rows * max(1, len(df.columns) / 4) <= broadcast_row_limit(df.sparkSession)
    return F.broadcast(df) if fits else df.hint(otherwise)
