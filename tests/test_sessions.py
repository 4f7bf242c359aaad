"""Jobs that keep a table go on in a later session, and fail if the table is gone."""

from __future__ import annotations

import os
import shutil
import subprocess
import sys

import pytest

from replygraph.plans import loading, streams
from replygraph.runtime import job_paths
from replygraph.sources.sinks import committed_versions

# One session with a checkpoint folder and no table folder: how many rows do both jobs return?
SESSION = """
import sys
from pyspark.sql import SparkSession
from replygraph.plans import loading, streams
spark = SparkSession.builder.master("local[2]").config("spark.checkpoint.dir", sys.argv[1]).config("spark.ui.enabled", "false").config(
    "spark.sql.shuffle.partitions", "2").getOrCreate()
print("rows", streams.stream_layer_counts_hourly(spark, sys.argv[2]).count(), loading.merge_new_interactions(spark, sys.argv[2]).count())
"""


def _write(spark, folder, lines):
    edge = "1L AS from_node, 2L AS to_node, 'answer' AS edge_type, timestamp_seconds(id * 7200) AS ts"
    spark.range(5).selectExpr(*edge.split(", ")).write.mode("overwrite").parquet(f"{folder}/interactions.parquet")
    for table in ("a2q_lines", "c2q_lines", "c2a_lines"):
        spark.createDataFrame([(line,) for line in lines], "value string").write.mode("append").parquet(f"{folder}/{table}.parquet")


def test_a_later_session_has_the_same_rows(spark, tmp_path):
    _write(spark, tmp_path, ["1 2 0", "7 8 9", "bad"])
    found = []
    for _ in range(2):
        run = subprocess.run([sys.executable, "-c", SESSION, str(tmp_path / "shared"), str(tmp_path)], capture_output=True, text=True,
                             env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}, timeout=300)
        found.append([line for line in run.stdout.splitlines() if line.startswith("rows")])
    assert found == [["rows 5 10"]] * 2  # Five rows, 7 to 8 on three layers, and 1 to 2 on the two layers that lack it.


def test_a_merge_commits_only_what_it_adds(spark, tmp_path):
    _write(spark, tmp_path, ["1 2 0", "7 8 9"])
    root, _ = job_paths(spark, "interactions_merged", str(tmp_path))
    assert [loading.merge_new_interactions(spark, str(tmp_path)).count() for _ in range(2)] == [10, 10]
    assert committed_versions(spark, root) == [0]
    _write(spark, tmp_path, ["7 8 10"])
    assert loading.merge_new_interactions(spark, str(tmp_path)).count() == 13
    assert committed_versions(spark, root) == [0, 1]


def test_progress_without_its_table_is_an_error(spark, tmp_path):
    _write(spark, tmp_path, [])
    assert streams.stream_running_in_degree(spark, str(tmp_path)).count() == 1
    table, _ = job_paths(spark, "running_in_degree", str(tmp_path))
    shutil.move(table, tmp_path / "lost")
    with pytest.raises(RuntimeError, match="no table"):
        streams.stream_running_in_degree(spark, str(tmp_path))
