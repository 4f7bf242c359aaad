"""Streaming sinks: exactly-once file appends and per-batch upserts into versioned tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from replygraph.sources.sinks import commit_version, committed_versions, read_latest

_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def append_files(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Start appending ``stream`` to parquet files at ``path``; returns the query."""
    writer = stream.writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", checkpoint).option("path", path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def upserter(root: str, keys: list[str], schema: str):
    """A ``foreachBatch`` function that upserts each batch's rows into the table at ``root``.

    Rows whose key matches (nulls equal) replace the current ones. The batch
    id is the version number: a batch replayed after a restart finds its
    version committed and is skipped, so the table advances exactly once per
    batch.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id in committed_versions(spark, root):
            return
        current = read_latest(spark, root, schema)
        if current is None:
            merged = batch
        else:
            changed = batch.select(*[batch[k].alias(f"_k_{k}") for k in keys])
            cond = reduce(lambda a, b: a & b, [current[k].eqNullSafe(changed[f"_k_{k}"]) for k in keys])
            merged = current.join(changed, cond, "left_anti").unionByName(batch.select(*current.columns))
        commit_version(merged, root, batch_id)

    return upsert


def upsert_stream(stream: DataFrame, root: str, keys: list[str], checkpoint: str, available_now: bool = True,
                  state_partitions: int | None = None):
    """Start upserting an aggregating ``stream`` (update mode) into the table at ``root``.

    Every batch runs a task for each partition of the state, which a new query takes from the session's shuffle
    partitions. ``state_partitions`` gives a smaller number for a stream whose groups stay few however much comes in.
    """
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stream.schema.fields)
    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(upserter(root, keys, schema))
    if available_now:
        writer = writer.trigger(availableNow=True)
    conf = stream.sparkSession.conf
    usual = conf.get(_PARTITIONS_CONF)
    try:
        if state_partitions is not None:
            conf.set(_PARTITIONS_CONF, str(min(state_partitions, int(usual))))
        return writer.start()  # A query copies the session's settings when it starts.
    finally:
        conf.set(_PARTITIONS_CONF, usual)
