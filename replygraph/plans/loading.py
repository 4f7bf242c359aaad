"""Loading raw line tables into the edge table: full load, validated load, audits and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replygraph.operators import edges as ed
from replygraph.operators.iteration import materialize_observed
from replygraph.runtime import broadcast_row_limit, job_paths, new_table_path
from replygraph.sources import lines as ln
from replygraph.sources.sinks import commit_version, next_version, read_all, write_table
from replygraph.sources.tables import EDGE_SCHEMA, read_interactions


def edge_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answer line table as a two-column edge table, one row per line."""
    return ln.parse_edges(ln.read_lines(spark, data_dir, "a2q_lines"))


def parse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comment-on-question line next to its parsed endpoint ids."""
    return ln.parse_edges(ln.read_lines(spark, data_dir, "c2q_lines"), keep_value=True)


def union_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three parsed layers bag-unioned into ``from_node, to_node, edge_type``."""
    layers = [
        ed.tag_edges(ln.parse_edges(ln.read_lines(spark, data_dir, table)), label)
        for label, table in ln.LAYER_TABLES.items()
    ]
    return ed.union_layers(*layers)


def load_interaction_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the three line tables as a typed, layer-tagged edge row, written out."""
    loaded = ln.load_interaction_graph(ln.read_layer_lines(spark, data_dir))
    return write_table(loaded, new_table_path(spark, "interactions_loaded"))


def validated_interaction_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write well-formed lines to the edge table and every other line to a quarantine table.

    After both writes, the rows that landed are counted per line table and
    checked against the input line counts; a mismatch fails the job.
    """
    tagged = ln.read_layer_lines(spark, data_dir)
    classified = ln.classify_lines(tagged)
    edges = write_table(ln.valid_edges(classified), new_table_path(spark, "interactions_valid"))
    quarantine = write_table(ln.quarantined_lines(classified), new_table_path(spark, "quarantine"))
    check_load_counts(tagged, edges, quarantine)
    return edges


def check_load_counts(tagged: DataFrame, edges: DataFrame, quarantine: DataFrame) -> None:
    """Raise unless valid rows plus quarantined lines equal the input lines of each table."""
    source_of = F.create_map(*[x for label, table in ln.LAYER_TABLES.items() for x in (F.lit(label), F.lit(table))])
    landed = edges.select(source_of[F.col("edge_type")].alias("source")).unionByName(quarantine.select("source"))
    expected = tagged.groupBy("source").agg(F.count(F.lit(1)).alias("n_in"))
    got = landed.groupBy("source").agg(F.count(F.lit(1)).alias("n_out"))
    bad = expected.join(got, "source", "full").where(
        F.coalesce("n_in", F.lit(0)) != F.coalesce("n_out", F.lit(0))
    ).collect()
    if bad:
        raise RuntimeError(f"load lost or invented lines: {[r.asDict() for r in bad]}")


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines without three usable tokens, with the reason."""
    return ln.quarantined_lines(ln.classify_lines(ln.read_layer_lines(spark, data_dir), time="seconds"))


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line table: lines, usable edges, each failure kind and exact repeats."""
    return ln.line_quality(ln.read_layer_lines(spark, data_dir))


def new_edges(edges: DataFrame, valid: DataFrame, broadcast_limit: int) -> DataFrame:
    """Each distinct valid row that ``edges`` doesn't have, compared on all four columns.

    The new rows are deduplicated first. When they are few (counted against
    ``broadcast_limit``) the rows already present are found by a broadcast
    semi join that streams the large edge table without shuffling it;
    otherwise a shuffled anti join does the same.
    """
    keys = ["from_node", "to_node", "edge_type", "ts"]
    fresh = valid.select(*keys).distinct()
    if fresh.count() <= broadcast_limit:
        present = edges.select(*keys).join(F.broadcast(fresh), keys, "left_semi").distinct()
        return fresh.join(present, keys, "left_anti")
    return fresh.join(edges.select(*keys), keys, "left_anti")


def merge_into_table(spark: SparkSession, table_root: str, base: DataFrame, valid: DataFrame) -> DataFrame:
    """Commit the rows that the edge table at ``table_root`` lacks, and return the table.

    The first commit holds ``base`` and its new rows, each later one only what it adds, so a
    merge writes as much as it brings. Without new rows nothing is committed. Readers see a
    merge's rows all at once, when its write has committed.
    """
    current = read_all(spark, table_root, EDGE_SCHEMA)
    added, size = materialize_observed(new_edges(base if current is None else current, valid, broadcast_row_limit(spark)), n=F.count(F.lit(1)))
    if current is None:
        commit_version(base.unionByName(added), table_root, 0)
    elif size["n"]:
        commit_version(added, table_root, next_version(spark, table_root))
    return read_all(spark, table_root, EDGE_SCHEMA)


def merge_new_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid new lines into the data folder's merged edge table, in one commit.

    The table starts as ``interactions`` and stays in one place, so a rerun, also in a later
    session, adds only lines that it hasn't seen. Invalid lines go to the quarantine table.
    """
    classified = ln.classify_lines(ln.read_layer_lines(spark, data_dir))
    write_table(ln.quarantined_lines(classified), new_table_path(spark, "quarantine"))
    table_root, _ = job_paths(spark, "interactions_merged", data_dir)
    return merge_into_table(spark, table_root, read_interactions(spark, data_dir), ln.valid_edges(classified))


# DuckDB statements of the same results. The parse of token i of ``value``:
def _duck_token(i: int) -> str:
    tok = rf"regexp_replace(string_split(value, ' ')[{i + 1}], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    return f"(CASE WHEN regexp_full_match({tok}, '[+-]?[0-9]+') THEN TRY_CAST({tok} AS BIGINT) END)"


_FROM, _TO, _SECS = _duck_token(0), _duck_token(1), _duck_token(2)

_TAGGED_LINES = """
  SELECT 'a2q_lines' AS source, 'answer' AS edge_type, value FROM a2q_lines
  UNION ALL SELECT 'c2q_lines', 'comment-on-question', value FROM c2q_lines
  UNION ALL SELECT 'c2a_lines', 'comment-on-answer', value FROM c2a_lines
"""

_PARSED = f"""
  SELECT source, edge_type, value, {_FROM} AS from_node, {_TO} AS to_node,
         {_SECS} AS seconds, to_timestamp({_SECS}) AS ts
  FROM ({_TAGGED_LINES})
"""

EDGE_LIST_SCAN_SQL = f"SELECT {_FROM} AS from_node, {_TO} AS to_node FROM a2q_lines"

PARSE_EDGES_SQL = f"SELECT value, {_FROM} AS from_node, {_TO} AS to_node FROM c2q_lines"

UNION_LAYERS_SQL = f"SELECT from_node, to_node, edge_type FROM ({_PARSED})"

LOAD_INTERACTION_GRAPH_SQL = f"SELECT from_node, to_node, edge_type, ts FROM ({_PARSED})"

VALIDATED_INTERACTION_LOAD_SQL = f"""
SELECT from_node, to_node, edge_type, ts FROM ({_PARSED})
WHERE from_node IS NOT NULL AND to_node IS NOT NULL AND ts IS NOT NULL
"""

QUARANTINE_BAD_LINES_SQL = f"""
SELECT source, value,
       CASE WHEN (from_node IS NULL)::INT + (to_node IS NULL)::INT + (seconds IS NULL)::INT > 1 THEN 'several'
            WHEN from_node IS NULL THEN 'from' WHEN to_node IS NULL THEN 'to' ELSE 'time' END AS reason
FROM ({_PARSED})
WHERE from_node IS NULL OR to_node IS NULL OR seconds IS NULL
"""

LINE_QUALITY_REPORT_SQL = f"""
SELECT source, count(*) AS n_lines,
       count(*) FILTER (WHERE from_node IS NOT NULL AND to_node IS NOT NULL AND seconds IS NOT NULL) AS n_valid,
       count(*) FILTER (WHERE from_node IS NULL) AS n_bad_from,
       count(*) FILTER (WHERE to_node IS NULL) AS n_bad_to,
       count(*) FILTER (WHERE seconds IS NULL) AS n_bad_time,
       count(*) - count(DISTINCT value) AS n_repeats
FROM ({_PARSED}) GROUP BY source
"""

MERGE_NEW_INTERACTIONS_SQL = f"""
SELECT from_node, to_node, edge_type, ts FROM interactions
UNION ALL
(SELECT DISTINCT from_node, to_node, edge_type, ts FROM ({VALIDATED_INTERACTION_LOAD_SQL})
 EXCEPT
 SELECT from_node, to_node, edge_type, ts FROM interactions)
"""

STREAM_INGEST_INTERACTIONS_SQL = f"SELECT DISTINCT * FROM ({VALIDATED_INTERACTION_LOAD_SQL})"
