"""Streaming jobs: restarts neither lose nor repeat rows; replays are idempotent; late rows."""

from __future__ import annotations

import datetime as dt
import os
import time
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from replygraph.plans import streams
from replygraph.runtime import job_paths
from replygraph.sources import lines as ln
from replygraph.sources.sinks import read_latest
from replygraph.streaming import operators as so
from replygraph.streaming.sinks import append_files, upsert_stream, upserter
from replygraph.streaming.sources import interaction_stream, line_streams


def _split(src: str, dest: str, table: str, parts: int) -> None:
    data = pq.read_table(src)
    step = -(-data.num_rows // parts)
    folder = os.path.join(dest, f"{table}.parquet")
    os.mkdir(folder)
    for i in range(parts):
        pq.write_table(data.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


def _stop_after_first_batch(query) -> None:
    deadline = time.time() + 120
    while query.isActive and query.lastProgress is None and time.time() < deadline:
        time.sleep(0.2)
    query.stop()


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_dedup_stream_survives_restart(spark, sf001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    _split(os.path.join(sf001, "interactions.parquet"), str(landing), "interactions", 4)
    out, ckpt = str(tmp_path / "clean"), str(tmp_path / "ckpt")
    first = append_files(so.deduplicated(interaction_stream(spark, str(landing), 1)), out, ckpt)
    _stop_after_first_batch(first)
    append_files(so.deduplicated(interaction_stream(spark, str(landing), 1)), out, ckpt).awaitTermination()
    got = _bag(spark.read.parquet(out).select("from_node", "to_node", "edge_type", "ts"))
    want = _bag(spark.read.parquet(os.path.join(sf001, "interactions.parquet")).distinct())
    assert got == want


def test_resumable_load_equals_one_load(spark, sf001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for table in ln.LAYER_TABLES.values():
        _split(os.path.join(sf001, f"{table}.parquet"), str(landing), table, 3)
    out, ckpt = str(tmp_path / "loaded"), str(tmp_path / "ckpt")
    for _ in range(2):
        q = append_files(so.all_line_edges(line_streams(spark, str(landing), 1)), out, ckpt)
        _stop_after_first_batch(q)
    append_files(so.all_line_edges(line_streams(spark, str(landing), 1)), out, ckpt).awaitTermination()
    got = _bag(spark.read.parquet(out).select("from_node", "to_node", "edge_type", "ts"))
    want = _bag(ln.load_interaction_graph(ln.read_layer_lines(spark, sf001)))
    assert got == want


def test_running_counts_restart_and_replay(spark, sf001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    _split(os.path.join(sf001, "interactions.parquet"), str(landing), "interactions", 3)
    root, ckpt = str(tmp_path / "degree"), str(tmp_path / "ckpt")
    first = upsert_stream(so.running_in_degree(interaction_stream(spark, str(landing), 1)), root, ["node"], ckpt)
    _stop_after_first_batch(first)
    upsert_stream(so.running_in_degree(interaction_stream(spark, str(landing), 1)), root, ["node"],
                  ckpt).awaitTermination()
    table = read_latest(spark, root, "node bigint, in_degree bigint")
    edges = spark.read.parquet(os.path.join(sf001, "interactions.parquet"))
    want = {r.to_node: r["count"] for r in edges.groupBy("to_node").count().collect()}
    assert {r.node: r.in_degree for r in table.collect()} == want


def test_upsert_replay_is_skipped(spark, tmp_path):
    root = str(tmp_path / "t")
    write = upserter(root, ["node"], "node bigint, n bigint")
    write(spark.createDataFrame([(1, 5), (None, 2)], "node bigint, n bigint"), 0)
    write(spark.createDataFrame([(1, 7)], "node bigint, n bigint"), 1)
    write(spark.createDataFrame([(1, 99)], "node bigint, n bigint"), 1)
    write(spark.createDataFrame([(None, 3)], "node bigint, n bigint"), 2)
    got = {r.node: r.n for r in read_latest(spark, root, "node bigint, n bigint").collect()}
    assert got == {1: 7, None: 3}


def test_watermark_drops_rows_older_than_a_day(spark, tmp_path):
    landing = tmp_path / "landing" / "interactions.parquet"
    landing.mkdir(parents=True)
    day = dt.datetime(2024, 3, 10, 12, tzinfo=dt.timezone.utc)
    # Made-up arrival batches. Spark filters late input with the watermark of the
    # previous batch, so the late 03-10 row comes two batches after the 03-13 row.
    batches = [
        [(1, 2, "answer", day)],
        [(1, 3, "answer", day + dt.timedelta(days=3))],
        [(6, 7, "answer", day + dt.timedelta(days=2, hours=20))],
        [(4, 5, "answer", day)],
    ]
    schema = pa.schema([("from_node", pa.int64()), ("to_node", pa.int64()), ("edge_type", pa.string()),
                        ("ts", pa.timestamp("us", tz="UTC"))])
    for i, rows in enumerate(batches):
        table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
        path = landing / f"part-{i:03d}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    root, ckpt = str(tmp_path / "daily"), str(tmp_path / "ckpt")
    upsert_stream(so.watermarked_daily_counts(interaction_stream(spark, str(landing.parent), 1)), root,
                  ["day", "edge_type"], ckpt).awaitTermination()
    got = {(r.day.isoformat(), r.n_rows) for r in read_latest(spark, root, "day date, edge_type string, n_rows bigint").collect()}
    # The late 03-10 row arrives after the watermark passed 03-12 12:00 and is dropped.
    assert got == {("2024-03-10", 1), ("2024-03-13", 2)}


def test_daily_counts_keep_few_state_partitions(spark, sf0001):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    try:
        streams.stream_watermarked_daily_counts(spark, sf0001)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "24"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    _, progress = job_paths(spark, "daily_counts", sf0001)
    partitions = [p for p in os.listdir(os.path.join(progress, "state", "0")) if p.isdigit()]
    assert len(partitions) == streams.DAILY_STATE_PARTITIONS
