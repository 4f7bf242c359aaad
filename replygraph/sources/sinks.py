"""Writing tables, and committing new versions of a table atomically.

``write_table`` writes one run's output to a fresh folder and returns the
written table, so a report's result is what landed on storage.

A *versioned table* is a folder of ``version=<n>.<attempt>`` sub-folders. A version is
committed when Spark's job commit has written its ``_SUCCESS`` marker; readers
only ever see the newest committed version, so replacing a table is a single
commit and a failed write leaves the previous version in force. Writing a
version that is already committed is skipped, which makes per-micro-batch
writes idempotent when a stream replays a batch after a restart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from replygraph.runtime import run_id

_SUCCESS = "_SUCCESS"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    order_by: list[Column | str] | None = None,
) -> DataFrame:
    """Write ``df`` as parquet to a new folder ``path`` and return the written table.

    With ``order_by`` the rows are globally sorted, so the files hold them in
    that order (range-partitioned, one sorted run per file).
    """
    if order_by:
        df = df.orderBy(*order_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _committed(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed version number -> folder; the first committed attempt of a version wins."""
    fs, hroot, jvm = _fs(spark, root)
    if not fs.exists(hroot):
        return {}
    found: dict[int, str] = {}
    for status in sorted(fs.listStatus(hroot), key=lambda s: s.getPath().getName()):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("version=")):
            continue
        marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), _SUCCESS)
        number = int(name.split("=", 1)[1].split(".", 1)[0])
        if number not in found and fs.exists(marker):
            found[number] = status.getPath().toString()
    return found


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions of the table at ``root`` whose write has committed, ascending."""
    return sorted(_committed(spark, root))


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame | None:
    """The newest committed version of the table at ``root``, or None if there is none."""
    committed = _committed(spark, root)
    if not committed:
        return None
    return spark.read.schema(schema).parquet(committed[max(committed)])


def read_all(spark: SparkSession, root: str, schema: str) -> DataFrame | None:
    """All committed versions together, for a table whose versions each hold added rows; None if there are none."""
    committed = _committed(spark, root)
    return spark.read.schema(schema).parquet(*committed.values()) if committed else None


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def commit_version(df: DataFrame, root: str, version: int) -> bool:
    """Write ``df`` as ``version`` of the table; False if that version was already committed.

    Each attempt writes its own folder, so an attempt that died leaves an
    uncommitted folder that readers ignore and nothing is overwritten.
    """
    spark = df.sparkSession
    if version in _committed(spark, root):
        return False
    df.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/version={version:09d}.{run_id()}")
    return True


def next_version(spark: SparkSession, root: str) -> int:
    versions = committed_versions(spark, root)
    return versions[-1] + 1 if versions else 0
