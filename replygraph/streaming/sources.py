"""Streaming reads of the interaction table and the raw line tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replygraph.sources.lines import LAYER_TABLES
from replygraph.sources.tables import EDGE_SCHEMA, LINE_SCHEMA, table_path


def table_stream(spark: SparkSession, folder: str, table: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<folder>/<table>.parquet``, one file or a folder of part files."""
    path = table_path(folder, table)
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if files.getFileStatus(location).isDirectory():
        return reader.parquet(path)
    # A stream reads folders only, so a single file is picked out of its own by name.
    return reader.option("pathGlobFilter", location.getName()).parquet(folder)


def interaction_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The interaction table as a stream of ``from_node, to_node, edge_type, ts``."""
    return table_stream(spark, folder, "interactions", EDGE_SCHEMA, max_files_per_trigger)


def line_streams(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The three line tables as one stream of ``source, edge_type, value``."""
    parts = [
        table_stream(spark, folder, table, LINE_SCHEMA, max_files_per_trigger).select(
            F.lit(table).alias("source"), F.lit(label).alias("edge_type"), "value")
        for label, table in LAYER_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, parts)
