"""Parquet tables of an interaction data set, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EDGE_SCHEMA = "from_node bigint, to_node bigint, edge_type string, ts timestamp"
LINE_SCHEMA = "value string"
SEED_SCHEMA = "set_id bigint, node bigint"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded edge table: ``from_node, to_node, edge_type, ts``."""
    return spark.read.schema(EDGE_SCHEMA).parquet(table_path(data_dir, "interactions"))


def read_seed_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin lists for searches: ``set_id, node``; an origin may be listed more than once."""
    return spark.read.schema(SEED_SCHEMA).parquet(table_path(data_dir, "seed_sets"))


def seed_origins(seed_sets: DataFrame, set_id: int) -> DataFrame:
    """The origins of one seed set as a ``node`` column, repeats kept."""
    return seed_sets.where(seed_sets.set_id == set_id).select("node")
