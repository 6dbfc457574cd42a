"""Stream jobs on tables that are stored as many part files, and after a stop."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from streamkit.functions.fields import time_of
from streamkit.operators.enrich import province
from streamkit.plans import streams
from streamkit.sources.kafka import decode_messages

FILES = 40
#: Each table with the columns that give the order in which its rows arrive.
TABLES = {
    "timed_lines": ["line_id"],
    "word_lines": ["line_id"],
    "number_lines": ["line_id"],
    "pair_lines": ["line_id"],
    "activity_messages": ["partition", "offset"],
}


def write_parts(data_dir, folder, parts, shuffled=()):
    """Some of the :data:`FILES` parts of every table, and the mapping as one file."""
    for table, order in TABLES.items():
        rows = pd.read_parquet(os.path.join(data_dir, "sf0.001", f"{table}.parquet"))
        rows = rows.sample(frac=1, random_state=1) if table in shuffled else rows.sort_values(order)
        os.makedirs(f"{folder}/{table}.parquet", exist_ok=True)
        for i in parts:
            piece = rows.iloc[len(rows) * i // FILES : len(rows) * (i + 1) // FILES]
            piece.to_parquet(f"{folder}/{table}.parquet/part-{i:05}.parquet", coerce_timestamps="us")
    if not os.path.exists(f"{folder}/activity_mapping.parquet"):
        pd.read_parquet(os.path.join(data_dir, "sf0.001", "activity_mapping.parquet")).to_parquet(
            f"{folder}/activity_mapping.parquet", coerce_timestamps="us"
        )


def same(a, b):
    return a.exceptAll(b.select(a.columns)).isEmpty() and b.select(a.columns).exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def mixed(tmp_path_factory, data_dir):
    folder = str(tmp_path_factory.mktemp("mixed"))
    write_parts(data_dir, folder, range(FILES), shuffled=TABLES)
    return folder


@pytest.fixture(scope="module")
def ordered(tmp_path_factory, data_dir):
    folder = str(tmp_path_factory.mktemp("ordered"))
    write_parts(data_dir, folder, range(FILES))
    return folder


@pytest.mark.parametrize("job", ["key_totals_stream_latest", "word_count_stream_latest", "parsed_lines_stream_sink", "kafka_activity_parquet_sink"])
def test_rows_in_any_order_over_many_files(spark, data_dir, mixed, job):
    run = getattr(streams, job)
    assert same(run(spark, mixed), run(spark, os.path.join(data_dir, "sf0.001")))


@pytest.mark.parametrize("job", ["word_running_count", "global_count_window_stream"])
def test_rows_in_order_over_many_files(spark, data_dir, ordered, job):
    run = getattr(streams, job)
    assert same(run(spark, ordered), run(spark, os.path.join(data_dir, "sf0.001")))


@pytest.mark.parametrize(
    "job",
    [
        "resumable_line_count", "kafka_resumable_word_count", "parsed_lines_stream_sink", "keyed_count_window_stream",
        "kafka_activity_parquet_sink", "word_record_reduce_stream", "bucket_total_stream", "keyed_arrival_tumbling_stream",
    ],
)
def test_a_stopped_job_goes_on_where_it_was(spark, data_dir, scratch, job):
    run = getattr(streams, job)
    write_parts(data_dir, f"{scratch}/in", range(12))
    assert run(spark, f"{scratch}/in", f"{scratch}/run").count() > 0
    write_parts(data_dir, f"{scratch}/in", range(12, FILES))
    assert same(run(spark, f"{scratch}/in", f"{scratch}/run"), run(spark, os.path.join(data_dir, "sf0.001")))


def test_names_added_between_batches_reach_later_messages_only(spark, data_dir, scratch):
    write_parts(data_dir, f"{scratch}/in", range(10))
    before = {(r.partition, r.offset): r.act_name for r in streams.dimension_refresh_lookup(spark, f"{scratch}/in", f"{scratch}/run").collect()}
    mapping = pd.read_parquet(f"{scratch}/in/activity_mapping.parquet")
    newer = mapping.drop_duplicates("id").assign(name="renamed", version=99)
    pd.concat([mapping, newer]).to_parquet(f"{scratch}/in/activity_mapping.parquet", coerce_timestamps="us")
    write_parts(data_dir, f"{scratch}/in", range(10, 20))
    after = streams.dimension_refresh_lookup(spark, f"{scratch}/in", f"{scratch}/run").collect()
    assert len(after) > len(before)
    for r in after:
        old = (r.partition, r.offset) in before
        assert r.act_name == before[r.partition, r.offset] if old else r.act_name in ("renamed", None)


def test_open_sessions_fail_the_job_instead_of_going_missing(spark, data_dir):
    with pytest.raises(TimeoutError, match="still open"):
        streams.live_arrival_session_close(spark, os.path.join(data_dir, "sf0.001"), gap_ms=600_000, max_wait_s=3)


def test_extreme_times_are_null(spark):
    rows = spark.createDataFrame([(2**63 - 1,), (-(2**63),), (0,), (None,)], "t long")
    assert [r[0] for r in rows.select(F.unix_millis(time_of("t"))).collect()] == [None, None, 0, None]


def test_a_bad_key_leaves_the_value_readable(spark):
    message = spark.createDataFrame([(bytearray(b"\xff"), bytearray(b"a b"))], "key binary, value binary")
    row = decode_messages(message).first()
    assert (row.decodable, row.key_text, row.value_text) == (False, None, "a b")


def test_text_after_a_reply_makes_it_invalid(spark):
    body = '{"regeocode":{"addressComponent":{"province":"P"}}}'  # made up, like the damaged forms below
    rows = [(200, b) for b in (body, body + " trailing", body + "," + body, body[:-1], None)]
    got = spark.createDataFrame(rows, "status int, body string").select(province("status", "body"))
    assert [r[0] for r in got.collect()] == ["P", None, None, None, None]
