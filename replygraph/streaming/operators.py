"""Streaming transformations over the interaction and line streams.

Aggregations without a watermark keep their state for ever (nothing is ever
too late); their state lives in the query's checkpoint, which on large
clusters should use the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replygraph.functions.calendar import utc_day, utc_hour_start
from replygraph.functions.tokens import parse_line_columns

_EDGE_COLUMNS = ["from_node", "to_node", "edge_type", "ts"]


def deduplicated(events: DataFrame) -> DataFrame:
    """Each distinct full row once; later repeats (in any batch) are dropped."""
    return events.dropDuplicates(_EDGE_COLUMNS)


def valid_line_edges(lines: DataFrame) -> DataFrame:
    """Parsed edges of lines whose three tokens are usable."""
    cols = parse_line_columns("value")
    parsed = lines.select(cols["from_node"].alias("from_node"), cols["to_node"].alias("to_node"),
                          "edge_type", cols["ts"].alias("ts"))
    return parsed.where(F.col("from_node").isNotNull() & F.col("to_node").isNotNull() & F.col("ts").isNotNull())


def all_line_edges(lines: DataFrame) -> DataFrame:
    """Parsed edges of every line, malformed tokens as nulls."""
    cols = parse_line_columns("value")
    return lines.select(cols["from_node"].alias("from_node"), cols["to_node"].alias("to_node"),
                        "edge_type", cols["ts"].alias("ts"))


def hourly_layer_counts(events: DataFrame) -> DataFrame:
    """Rows per UTC hour of event time and layer: ``window_start, edge_type, n_rows``."""
    return events.groupBy(utc_hour_start("ts").alias("window_start"), "edge_type").agg(
        F.count(F.lit(1)).alias("n_rows"))


def running_in_degree(events: DataFrame) -> DataFrame:
    """Rows per ``to_node`` so far: ``node, in_degree``."""
    return events.groupBy(F.col("to_node").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))


def first_contacts(events: DataFrame) -> DataFrame:
    """Earliest row per ordered pair: ``from_node, to_node, first_ts, edge_type``.

    The minimum of ``(ts, edge_type)`` picks the earliest time and, on a tie,
    the smallest label; late rows lower it whenever they arrive.
    """
    pairs = events.where(F.col("from_node").isNotNull() & F.col("to_node").isNotNull())
    first = pairs.groupBy("from_node", "to_node").agg(F.min(F.struct("ts", "edge_type")).alias("_first"))
    return first.select("from_node", "to_node", F.col("_first.ts").alias("first_ts"),
                        F.col("_first.edge_type").alias("edge_type"))


def answer_counts(events: DataFrame) -> DataFrame:
    """Answers per actor so far: ``node, n_answers``."""
    return events.where(F.col("edge_type") == "answer").groupBy(F.col("from_node").alias("node")).agg(
        F.count(F.lit(1)).alias("n_answers"))


def watermarked_daily_counts(events: DataFrame, delay: str = "1 day") -> DataFrame:
    """Rows per UTC day and layer, with an event-time watermark of ``delay``.

    Rows older than the watermark when they arrive are dropped and counted
    nowhere; a day's count is final once the watermark passes its end.
    """
    windows = events.withWatermark("ts", delay).groupBy(F.window("ts", "1 day"), "edge_type").agg(
        F.count(F.lit(1)).alias("n_rows"))
    return windows.select(utc_day(F.col("window.start")).alias("day"), "edge_type", "n_rows")
