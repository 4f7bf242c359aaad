"""Raw edge-list line tables: one ``value`` string per text line, three layers.

Each layer arrives as its own line table. ``parse_lines`` applies the parsing
rule of :mod:`replygraph.functions.tokens` and tags the layer. Loading keeps
every line (malformed ones become null endpoints); the validated load keeps
only lines whose three tokens are usable and quarantines the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replygraph.functions.tokens import parse_line_columns
from replygraph.sources.tables import LINE_SCHEMA, table_path

# Layer label and the line table that carries it.
LAYER_TABLES = {
    "answer": "a2q_lines",
    "comment-on-question": "c2q_lines",
    "comment-on-answer": "c2a_lines",
}


def read_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One raw line table as ``value string``."""
    return spark.read.schema(LINE_SCHEMA).parquet(table_path(data_dir, table))


def read_layer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three line tables as ``source, edge_type, value``, one row per line."""
    parts = [
        read_lines(spark, data_dir, table).select(
            F.lit(table).alias("source"), F.lit(layer).alias("edge_type"), "value"
        )
        for layer, table in LAYER_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def read_edge_list(spark: SparkSession, paths: str | list[str], sep: str = " ") -> DataFrame:
    """Read headerless text edge lists into ``from_node, to_node`` (tokens 0 and 1)."""
    return parse_edges(spark.read.text(paths), sep=sep)


def parse_edges(lines: DataFrame, keep_value: bool = False, sep: str = " ") -> DataFrame:
    """Endpoint ids of each line: ``[value,] from_node, to_node``; later tokens ignored."""
    cols = parse_line_columns("value", sep)
    out = [cols["from_node"].alias("from_node"), cols["to_node"].alias("to_node")]
    return lines.select(*(["value"] if keep_value else []), *out)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed edges of tagged lines: ``from_node, to_node, edge_type, ts``, one row per line."""
    cols = parse_line_columns("value")
    return lines.select(
        cols["from_node"].alias("from_node"),
        cols["to_node"].alias("to_node"),
        "edge_type",
        cols["ts"].alias("ts"),
    )


def load_interaction_graph(tagged_lines: DataFrame) -> DataFrame:
    """The full load: every line becomes an edge row, malformed tokens as nulls."""
    return parse_lines(tagged_lines)


def classify_lines(tagged_lines: DataFrame, time: str = "ts") -> DataFrame:
    """Parsed lines with a rejection ``reason`` (null for a valid line).

    ``reason`` is ``from``, ``to`` or ``time`` when exactly that token is
    unusable or absent, ``several`` when two or three are. With ``time="seconds"`` a time
    token is judged as a number; by default it must also give a timestamp.
    """
    cols = parse_line_columns("value")
    bad_time = cols[time].isNull().cast("int")
    parsed = tagged_lines.select(
        "source",
        "edge_type",
        "value",
        cols["from_node"].alias("from_node"),
        cols["to_node"].alias("to_node"),
        cols["ts"].alias("ts"),
        bad_time.alias("bad_time"),
    )
    bad_from = F.col("from_node").isNull().cast("int")
    bad_to = F.col("to_node").isNull().cast("int")
    n_bad = bad_from + bad_to + F.col("bad_time")
    reason = (
        F.when(n_bad == 0, F.lit(None).cast("string"))
        .when(n_bad > 1, "several")
        .when(bad_from == 1, "from")
        .when(bad_to == 1, "to")
        .otherwise("time")
    )
    return parsed.withColumn("reason", reason).drop("bad_time")


def valid_edges(classified: DataFrame) -> DataFrame:
    """Rows of lines whose three tokens are usable, repeats kept."""
    return classified.where(F.col("reason").isNull()).select("from_node", "to_node", "edge_type", "ts")


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines: ``source, value, reason``, value unchanged, repeats kept."""
    return classified.where(F.col("reason").isNotNull()).select("source", "value", "reason")


def line_quality(tagged_lines: DataFrame) -> DataFrame:
    """Per line table: lines, valid lines, each failure kind and exact repeats.

    Lines are first grouped by exact value (a map-side combine collapses
    re-delivered lines), so the parsing rule runs once per distinct line.
    """
    per_value = tagged_lines.groupBy("source", "value").agg(F.count(F.lit(1)).alias("copies"))
    cols = parse_line_columns("value")
    flags = per_value.select(
        "source",
        "copies",
        cols["from_node"].isNull().cast("long").alias("bad_from"),
        cols["to_node"].isNull().cast("long").alias("bad_to"),
        cols["seconds"].isNull().cast("long").alias("bad_time"),
    )
    valid = (F.col("bad_from") + F.col("bad_to") + F.col("bad_time") == 0).cast("long")
    counts = flags.groupBy("source").agg(
        F.sum("copies").alias("n_lines"),
        F.sum(valid * F.col("copies")).alias("n_valid"),
        F.sum(F.col("bad_from") * F.col("copies")).alias("n_bad_from"),
        F.sum(F.col("bad_to") * F.col("copies")).alias("n_bad_to"),
        F.sum(F.col("bad_time") * F.col("copies")).alias("n_bad_time"),
        (F.sum("copies") - F.count(F.lit(1))).alias("n_repeats"),
    )
    tables = tagged_lines.sparkSession.createDataFrame([(t,) for t in LAYER_TABLES.values()], "source string")
    return tables.join(counts, "source", "left").na.fill(0)
