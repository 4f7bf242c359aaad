"""Streaming jobs: each runs its query over all available input (``availableNow``),
waits for it to finish and returns the table it maintains.

A job keeps its progress and its table in one place per data folder, so running it
again, also after a stop midway or in a new session, goes on with the input that it hasn't
processed yet. Progress without its table is an error, as the rows written before are gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replygraph.operators.ranking import top_k
from replygraph.runtime import job_paths
from replygraph.sources.sinks import exists, read_latest
from replygraph.streaming import operators as so
from replygraph.streaming.sinks import append_files, upsert_stream
from replygraph.streaming.sources import interaction_stream, line_streams

#: Days and layers make a few thousand groups, whatever the number of interactions.
DAILY_STATE_PARTITIONS = 4


def _schema(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


def _places(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    """The job's table and progress; fails if input counts as processed but the table is missing."""
    table, progress = job_paths(spark, name, data_dir)
    if exists(spark, f"{progress}/commits/0") and not exists(spark, table):
        raise RuntimeError(f"{name} has progress at {progress} but no table at {table}; restore the table or delete the progress too")
    return table, progress


def run_append(stream: DataFrame, name: str, data_dir: str) -> DataFrame:
    spark = stream.sparkSession
    path, progress = _places(spark, name, data_dir)
    append_files(stream, path, progress).awaitTermination()
    return spark.read.schema(_schema(stream)).parquet(path)


def run_upsert(stream: DataFrame, name: str, data_dir: str, keys: list[str], state_partitions: int | None = None) -> DataFrame:
    spark = stream.sparkSession
    root, progress = _places(spark, name, data_dir)
    upsert_stream(stream, root, keys, progress, state_partitions=state_partitions).awaitTermination()
    table = read_latest(spark, root, _schema(stream))
    if table is None:
        return spark.createDataFrame([], _schema(stream))
    return table


def stream_dedup_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-only clean edge table with re-delivered rows dropped, however late."""
    return run_append(so.deduplicated(interaction_stream(spark, data_dir)), "interactions_clean", data_dir)


def stream_layer_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per UTC event-time hour and layer, kept up to date per micro-batch."""
    return run_upsert(so.hourly_layer_counts(interaction_stream(spark, data_dir)), "hourly_layer_counts", data_dir,
                      ["window_start", "edge_type"])


def stream_running_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-degree per user, upserted as counts change."""
    return run_upsert(so.running_in_degree(interaction_stream(spark, data_dir)), "running_in_degree", data_dir, ["node"])


def stream_new_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ordered pair's first interaction by event time, corrected by late rows."""
    return run_upsert(so.first_contacts(interaction_stream(spark, data_dir)), "first_contacts", data_dir,
                      ["from_node", "to_node"])


def stream_top_answerers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live top ten answer writers, from the continuously upserted answer counts."""
    counts = run_upsert(so.answer_counts(interaction_stream(spark, data_dir)), "answer_counts", data_dir, ["node"])
    return top_k(counts, "n_answers", 10)


def stream_watermarked_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per UTC day and layer under a one-day event-time watermark."""
    return run_upsert(so.watermarked_daily_counts(interaction_stream(spark, data_dir, max_files_per_trigger=16)), "daily_counts", data_dir,
                      ["day", "edge_type"], state_partitions=DAILY_STATE_PARTITIONS)


def stream_ingest_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line tables ingested as streams: valid, distinct edge rows appended to the edge table."""
    edges = so.deduplicated(so.valid_line_edges(line_streams(spark, data_dir)))
    return run_append(edges, "interactions_ingested", data_dir)


def resumable_interaction_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard load run as file-by-file batches that survive a stop.

    Each landing file is one micro-batch; the checkpoint records which files
    are committed, and the file sink's log makes each batch's output appear
    exactly once, so a restarted load resumes after the last committed batch.
    """
    edges = so.all_line_edges(line_streams(spark, data_dir, max_files_per_trigger=1))
    return run_append(edges, "interactions_loaded", data_dir)

STREAM_DEDUP_INTERACTIONS_SQL = "SELECT DISTINCT from_node, to_node, edge_type, ts FROM interactions"

STREAM_LAYER_COUNTS_HOURLY_SQL = """
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, edge_type, count(*) AS n_rows
FROM interactions GROUP BY ALL
"""

STREAM_RUNNING_IN_DEGREE_SQL = "SELECT to_node AS node, count(*) AS in_degree FROM interactions GROUP BY to_node"

STREAM_NEW_PAIRS_SQL = """
SELECT from_node, to_node, min(ts) AS first_ts, arg_min(edge_type, (ts, edge_type)) AS edge_type
FROM interactions WHERE from_node IS NOT NULL AND to_node IS NOT NULL GROUP BY ALL
"""

STREAM_TOP_ANSWERERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_answers DESC, node ASC NULLS LAST) AS INTEGER) AS rank,
       node, n_answers
FROM (SELECT from_node AS node, count(*) AS n_answers FROM interactions
      WHERE edge_type = 'answer' GROUP BY from_node)
ORDER BY rank LIMIT 10
"""
