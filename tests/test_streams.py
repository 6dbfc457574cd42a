"""Streams agree with batch whatever the micro-batch cuts, and resume after a stop."""

from __future__ import annotations

import sys
import time
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from support import rows
from streamkit.operators.parse import parse_timed
from streamkit.streaming.io import await_done, read_upsert_log, start_file_sink, start_state_only, start_upsert_log, stream_parquet
from streamkit.streaming.saved import go_on_from

LINE_SCHEMA = "line_id long, value string"


def _deliver(spark, folder, batch_no, values, first_id):
    data = [(first_id + i, v) for i, v in enumerate(values)]
    spark.createDataFrame(data, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/part-{batch_no:03d}")


def _stream(spark, folder):
    return stream_parquet(spark, f"{folder}/*", LINE_SCHEMA, max_files_per_trigger=1)


WORDS = [
    ["a b a", "c a", ""],
    ["b b", "a  c", "   "],
    ["c a b", "a"],
    ["x", "a a a"],
]


def _batch_lines(spark):
    flat, nid = [], 0
    for group in WORDS:
        for v in group:
            flat.append((nid, v))
            nid += 1
    return spark.createDataFrame(flat, LINE_SCHEMA)


def test_a_snapshot_stands_in_for_the_changes_before_it(spark, scratch):
    src, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    for i, word in enumerate("abcab"):
        _deliver(spark, src, i, [word], i)
    counts = _stream(spark, src).groupBy("value").agg(F.count(F.lit(1)).alias("count"))
    await_done(start_upsert_log(counts, ["value"], out, ck, snapshot_every=2))
    for old in Path(out, "changes").glob("batch_id=[0-3]/attempt=0/*.parquet"):
        old.write_bytes(b"made unreadable")
    assert rows(read_upsert_log(spark, out, ["value"], counts.schema)) == [("a", 2), ("b", 2), ("c", 1)]


PAIRS = [["a 1", "b 1", "a 2"], ["b 2", "a 3", "a x"], ["b 3", "a 4", "b 4", "a 5"], ["a 6", "b 5"]]


def test_event_time_windows_drop_rows_behind_the_watermark(spark, scratch):
    src, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    for i, line in enumerate(["1000,a,1", "7000,a,2", "2000,a,4", "3000,a,8", "20000,a,16"]):
        _deliver(spark, src, i, [line], i)
    valid = parse_timed(_stream(spark, src)).filter("ok").withWatermark("event_time", "2 seconds")
    sums = valid.groupBy("key", F.window("event_time", "5 seconds").alias("w")).agg(F.sum("n").alias("total"))
    flat = sums.select("key", F.col("w.start").alias("start"), "total")
    await_done(start_file_sink(flat, out, ck))
    got = sorted((int(r["start"].timestamp() * 1000), r["total"]) for r in spark.read.parquet(out).collect())
    assert got == [(0, 5), (5000, 2)]


def _state_rows(stream, checkpoint):
    """After one micro-batch, as open sessions would start further ones until they close."""
    operators = await_done(start_state_only(stream, checkpoint, "append", trigger="once")).lastProgress["stateOperators"]
    return sum(operator["numRowsTotal"] for operator in operators)


def test_totals_of_a_stopped_job_lead_the_records(spark, scratch):
    spark.createDataFrame([("a", 1, 7), ("c", 1, 9), ("a", 1, 8)], "k string, n long, at long").write.parquet(f"{scratch}/in")
    earlier = spark.createDataFrame([("a", 10), ("b", 20)], "k string, n long")
    records = go_on_from(stream_parquet(spark, f"{scratch}/in", "k string, n long, at long"), earlier, f"{scratch}/totals")
    await_done(start_file_sink(records, f"{scratch}/out", f"{scratch}/ck"))
    sums = spark.read.parquet(f"{scratch}/out").groupBy("k").agg(F.sum("n"), F.max("at"))
    assert rows(sums) == [("a", 12, 8), ("b", 20, None), ("c", 1, 9)]
