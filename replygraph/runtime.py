"""Session-level places the jobs write to: checkpoints, streaming state and output tables.

Iterative operators write their state as tables in the folder named by
``spark.checkpoint.dir``; output tables go under ``spark.replygraph.tableDir``, or
under the checkpoint folder if that is not set. On a cluster both must name shared
storage. Only a ``local`` or ``local[...]`` session without either setting gets a fresh private
temporary folder, made here in this run. A job that goes on where its last run stopped has its
progress and its table side by side, so neither can outlive the other's folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

TABLE_DIR_CONF = "spark.replygraph.tableDir"
BROADCAST_ROWS_CONF = "spark.replygraph.broadcastRowLimit"
DEFAULT_BROADCAST_ROWS = 200_000

_local_dirs: dict[tuple[str, str], str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master == "local" or spark.sparkContext.master.startswith("local[")


def _local_scratch(spark: SparkSession, kind: str) -> str:
    key = (spark.sparkContext.applicationId, kind)
    if key not in _local_dirs:
        _local_dirs[key] = tempfile.mkdtemp(prefix=f"replygraph-{kind}-")
    return _local_dirs[key]


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif _is_local(spark):
        sc.setCheckpointDir(_local_scratch(spark, "checkpoints"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared folder for checkpoints"
        )
    return sc.getCheckpointDir()


def table_dir(spark: SparkSession) -> str:
    """Base folder for tables the jobs write."""
    configured = spark.conf.get(TABLE_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if shared:
        return shared.rstrip("/") + "/tables"
    if _is_local(spark):
        return _local_scratch(spark, "tables")
    raise RuntimeError(f"neither {TABLE_DIR_CONF} nor spark.checkpoint.dir is set; tables need a shared folder")


def run_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output of table ``name``."""
    return f"{table_dir(spark)}/{name}/run-{run_id()}"


def job_paths(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    """The table that job ``name`` maintains for one data folder and the job's progress, the same in every run."""
    folder = f"{table_dir(spark)}/{name}/of-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"
    return f"{folder}/table", f"{folder}/progress"


def broadcast_row_limit(spark: SparkSession) -> int:
    """Row count up to which a side whose size was just counted may be broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))
