"""Streaming jobs.  Each builds its pipeline from the library's stream
sources and operators, reads a stored table as a file stream (new files under
the same name are picked up as they arrive), runs until the available input
is processed (``availableNow``) and returns the content of its exactly-once
sink.

Checkpoints and outputs go to a fresh folder under the session's working
folder (``spark.checkpoint.dir``).  Jobs that take ``run_dir`` keep them there
instead: called again with the same folder, after a stop or a failure, such a
job reads only what came since and returns the results over all of it.  A live
deployment starts the same pipeline with a processing-time trigger
(``start_file_sink(..., trigger="5 seconds")``).
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamkit.functions.render import ACTIVITY, WORD_RECORD, render
from streamkit.operators.aggregate import bucket_of_bytes
from streamkit.operators.enrich import rows_asked_for
from streamkit.operators.parse import parse_activities, parse_numbers, parse_pairs, parse_timed
from streamkit.operators.tokens import tokenize
from streamkit.operators.validate import quarantine_marker
from streamkit.plans import sqltext as q
from streamkit.plans.activity import ACTIVITY_NAME_ENRICHMENT_SQL, mapping, messages, with_names
from streamkit.plans.pairs import (
    COUNT_WINDOW,
    GLOBAL_COUNT_WINDOW_SUM_SQL,
    KEYED_ARRIVAL_TUMBLING_SUM_SQL,
    KEYED_COUNT_WINDOW_SUM_SQL,
    WORD_RECORD_RUNNING_REDUCE_SQL,
)
from streamkit.plans.words import BUCKET_SHARED_TOTAL_SQL, BUCKETS
from streamkit.session import fresh_dir, ship_package
from streamkit.sources.kafka import decode_messages
from streamkit.streaming.count_window import read_count_windows, start_count_windows
from streamkit.streaming.io import (
    await_done,
    dedup_records,
    read_batches,
    read_upsert_log,
    start_batch_sink,
    start_file_sink,
    start_state_only,
    start_upsert_log,
    stream_table,
)
from streamkit.streaming.running import running_stream
from streamkit.streaming.saved import go_on_from, saved_state
from streamkit.streaming.state import live_sessions, live_windows, use_rocksdb

MARKER = "halt"
# Files read per micro-batch; bounds what a micro-batch keeps in memory.
MAX_FILES_PER_TRIGGER = 16
#: Line ids hold the time of arrival in units of 2**-22 ms: about an hour of lines.
STRETCH = 3_600_000 << 22
#: The first and last millisecond of the years 1 to 9999.
CALENDAR_MS = (-62_135_596_800_000, 253_402_300_799_999)


class Run:
    """Folders of one run of a streaming job; a run that is given its folder goes on where it stopped."""

    def __init__(self, spark: SparkSession, name: str, folder: str | None = None):
        self.spark = spark
        self.root = folder.rstrip("/") if folder else fresh_dir(spark, f"streams/{name}")
        self.out = f"{self.root}/out"
        self.checkpoint = f"{self.root}/checkpoint"

    def side(self, name: str) -> tuple[str, str]:
        return f"{self.root}/{name}", f"{self.root}/checkpoint-{name}"


def _source(spark: SparkSession, base: str, table: str) -> DataFrame:
    return stream_table(spark, base, table, max_files_per_trigger=MAX_FILES_PER_TRIGGER)


def _records(spark: SparkSession, base: str, table: str) -> DataFrame:
    return dedup_records(_source(spark, base, table))


def _space_tokens(spark: SparkSession, base: str) -> DataFrame:
    return tokenize(_records(spark, base, "word_lines"), " ", token="word")


# --- running counts with one row per token ------------------------------------------

def _running(spark: SparkSession, run: Run, records: DataFrame, keys: list, order: list, aggs: list) -> DataFrame:
    out = running_stream(records, keys, order, aggs, STRETCH)
    await_done(start_file_sink(out, run.out, run.checkpoint))
    return spark.read.schema(out.schema).parquet(run.out)


def word_running_count(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Running count per word, one row per token, on the word line stream."""
    run = Run(spark, "word_running_count", run_dir)
    tokens = _space_tokens(spark, base).select("line_id", "pos", "word")
    counted = [("total", "count", F.lit(1))]
    return _running(spark, run, tokens, ["word"], ["line_id", "pos"], counted).select("line_id", "pos", "word", "total")


def word_record_reduce_stream(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Running sum per word over ``word n`` records, each record also rendered; lines that don't parse go to quarantine."""
    run = Run(spark, "word_record_reduce_stream", run_dir)
    parsed = parse_pairs(_records(spark, base, "pair_lines"))
    q_path, q_check = run.side("quarantine")
    side = start_file_sink(parsed.filter(~F.col("ok")).select("line_id", "value", "reason"), q_path, q_check)
    valid = parsed.filter("ok").select("line_id", F.col("key").alias("word"), F.col("n").cast("bigint").alias("n"))
    sums = _running(spark, run, valid, ["word"], ["line_id"], [("counts", "sum", "n")])
    await_done(side)
    return sums.select("line_id", "word", "counts", render(WORD_RECORD, "word", "counts").alias("text"))


def bucket_total_stream(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Running token count shared by the words of each bucket, labelled with the bucket's first word."""
    run = Run(spark, "bucket_total_stream", run_dir)
    tokens = _space_tokens(spark, base).select("line_id", "pos", "word", bucket_of_bytes("word", BUCKETS).alias("bucket"))
    shared = [("label", "first", "word"), ("total", "count", F.lit(1))]
    return _running(spark, run, tokens, ["bucket"], ["line_id", "pos"], shared)


def stateful_word_running_count(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Each word's count kept across micro-batches and emitted with every occurrence of the word."""
    run = Run(spark, "stateful_word_running_count", run_dir)
    tokens = _space_tokens(spark, base).select("line_id", "pos", "word")
    counted = [("count", "count", F.lit(1))]
    return _running(spark, run, tokens, ["word"], ["line_id", "pos"], counted).select("line_id", "pos", "word", "count")


# --- latest totals (update mode) --------------------------------------------------------

def key_totals_stream_latest(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Per-key totals in update mode, upserted by key; the final table."""
    run = Run(spark, "key_totals_stream_latest", run_dir)
    valid = parse_timed(_records(spark, base, "timed_lines")).filter("ok")
    totals = valid.groupBy("key").agg(F.sum(F.col("n").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("records"))
    await_done(start_upsert_log(totals, ["key"], run.out, run.checkpoint))
    return read_upsert_log(spark, run.out, ["key"], totals.schema).select("key", "total", "records")


def word_count_stream_latest(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Word counts in update mode, upserted by word; the final table."""
    run = Run(spark, "word_count_stream_latest", run_dir)
    counts = _space_tokens(spark, base).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    await_done(start_upsert_log(counts, ["word"], run.out, run.checkpoint))
    return read_upsert_log(spark, run.out, ["word"], counts.schema).select("word", "count")


def resumable_line_count(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Counts of identical lines; marker lines are quarantined, not counted."""
    run = Run(spark, "resumable_line_count", run_dir)
    records = _records(spark, base, "word_lines")
    good, bad = quarantine_marker(records, MARKER)
    q_path, q_check = run.side("quarantine")
    side = start_file_sink(bad.select("line_id", "value"), q_path, q_check)
    counts = good.groupBy(F.col("value").alias("line")).agg(F.count(F.lit(1)).alias("count"))
    await_done(start_upsert_log(counts, ["line"], run.out, run.checkpoint))
    await_done(side)
    return read_upsert_log(spark, run.out, ["line"], counts.schema).select("line", "count")


def line_count_changed_job(spark: SparkSession, base: str, stopped_at: str = "2024-03-08 00:00:00") -> DataFrame:
    """A line count that was stopped for good, continued by a job that also keeps when each line last came.

    The first job counts what arrived before ``stopped_at`` (UTC).  The second
    starts from its saved totals and reads only later records.  Marker lines are
    set aside.
    """
    use_rocksdb(spark)
    run = Run(spark, "line_count_changed_job")
    good, bad = quarantine_marker(_source(spark, base, "word_lines"), MARKER)
    q_path, q_check = run.side("quarantine")
    await_done(start_file_sink(dedup_records(bad).select("line_id", "value"), q_path, q_check))
    is_later = F.col("arrival_ts") >= F.lit(stopped_at).cast("timestamp")

    counts = dedup_records(good.where(~is_later)).groupBy(F.col("value").alias("line")).count()
    await_done(start_state_only(counts, run.checkpoint, "update"))
    earlier = saved_state(spark, run.checkpoint, "stateStoreSave").toDF("line", "count")

    totals, changed = run.side("changed")
    later = dedup_records(good.where(is_later)).select(F.col("value").alias("line"), F.lit(1).cast("long").alias("count"), "arrival_ts")
    both = go_on_from(later, earlier, totals).groupBy("line")
    await_done(start_state_only(both.agg(F.sum("count"), F.max("arrival_ts")), changed, "update"))
    return saved_state(spark, changed, "stateStoreSave").toDF("line", "count", "last_seen")


def kafka_resumable_word_count(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Word counts over message values of the activity topic, resumable."""
    run = Run(spark, "kafka_resumable_word_count", run_dir)
    msgs = decode_messages(_source(spark, base, "activity_messages"))
    q_path, q_check = run.side("quarantine")
    side = start_file_sink(msgs.filter("value_text IS NULL").select("partition", "offset", "value"), q_path, q_check)
    words = tokenize(msgs.filter("value_text IS NOT NULL"), " ", line="value_text", token="word")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    await_done(start_upsert_log(counts, ["word"], run.out, run.checkpoint))
    await_done(side)
    return read_upsert_log(spark, run.out, ["word"], counts.schema).select("word", "count")


# --- count windows ------------------------------------------------------------------------------

def global_count_window_stream(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Global windows of 5 numbers, carried across micro-batches, each emitted once."""
    run = Run(spark, "global_count_window_stream", run_dir)
    valid = parse_numbers(_records(spark, base, "number_lines")).filter("ok")
    await_done(start_count_windows(valid, [], "line_id", "n", COUNT_WINDOW, run.out, run.checkpoint))
    windows = read_count_windows(spark, run.out, COUNT_WINDOW)
    return windows.withColumnsRenamed({"first": "first_line_id", "last": "last_line_id"})


def keyed_count_window_stream(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Per-key windows of 5 pair records, the open window carried across micro-batches."""
    run = Run(spark, "keyed_count_window_stream", run_dir)
    valid = parse_pairs(_records(spark, base, "pair_lines")).filter("ok")
    await_done(start_count_windows(valid, ["key"], "line_id", "n", COUNT_WINDOW, run.out, run.checkpoint))
    return read_count_windows(spark, run.out, COUNT_WINDOW, "key string").select("key", "window_index", "total")


# --- sinks of parsed and enriched records ------------------------------------------------------------

def parsed_lines_stream_sink(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Valid timed records appended to a Parquet folder exactly once."""
    run = Run(spark, "parsed_lines_stream_sink", run_dir)
    valid = parse_timed(_records(spark, base, "timed_lines")).filter("ok")
    typed = valid.select("line_id", "epoch_ms", "key", F.col("n").alias("value"))
    await_done(start_file_sink(typed, run.out, run.checkpoint))
    return spark.read.schema(typed.schema).parquet(run.out)


def _named_activities(spark: SparkSession, base: str, run: Run, *columns: str | Column) -> DataFrame:
    """``columns`` of each well-formed message with the name that its activity had when the message was processed.

    Every micro-batch reads from the mapping, as it is stored at that time, the
    ids that it needs.  Rejected messages go to a quarantine folder.
    """
    parsed = parse_activities(_source(spark, base, "activity_messages"))
    q_path, q_check = run.side("quarantine")
    await_done(start_file_sink(parsed.filter(~F.col("ok")).select("partition", "offset", "value"), q_path, q_check))

    def named(batch: DataFrame) -> DataFrame:
        needed = rows_asked_for(mapping(batch.sparkSession, base), "id", batch, "act_id")
        return with_names(batch, needed).select(*columns)

    await_done(start_batch_sink(parsed.filter("ok"), named, run.out, run.checkpoint))
    schema = with_names(parse_activities(messages(spark, base)), mapping(spark, base)).select(*columns).schema
    return read_batches(spark, run.out, schema)


def kafka_activity_parquet_sink(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Enriched activity messages appended to a Parquet folder exactly once."""
    run = Run(spark, "kafka_activity_parquet_sink", run_dir)
    return _named_activities(spark, base, run, "partition", "offset", "timestamp", "user_id", "act_id", "act_name", "act_time")


def activity_name_enrichment(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Activity messages with current names, rendered, written to the result sink."""
    run = Run(spark, "activity_name_enrichment", run_dir)
    text = render(ACTIVITY, "user_id", "act_name", "act_time").alias("text")
    return _named_activities(spark, base, run, "partition", "offset", "user_id", "act_name", "act_time", text)


def dimension_refresh_lookup(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Stream-to-table lookup that re-reads the stored dimension for every
    micro-batch, so rows added to it affect only later records."""
    run = Run(spark, "dimension_refresh_lookup", run_dir)
    return _named_activities(spark, base, run, "partition", "offset", "user_id", "act_id", "act_name", "act_time")


# --- event-time streams ------------------------------------------------------------------------

def _timed_event_stream(spark: SparkSession, base: str, delay: str) -> DataFrame:
    """Valid timed records, once each; copies go before the watermark is set, since dropping them after it drops late records too."""
    valid = parse_timed(_records(spark, base, "timed_lines")).filter("ok")
    return valid.filter(F.col("epoch_ms").between(*CALENDAR_MS)).withWatermark("event_time", delay)


def event_time_tumbling_stream(spark: SparkSession, base: str) -> DataFrame:
    """Keyed 5 s event-time sums, 2 s watermark, closed windows in append mode."""
    run = Run(spark, "event_time_tumbling_stream")
    valid = _timed_event_stream(spark, base, "2 seconds")
    sums = valid.groupBy("key", F.window("event_time", "5 seconds").alias("w")).agg(
        F.sum(F.col("n").cast("bigint")).alias("total")
    )
    out = sums.select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total")
    await_done(start_file_sink(out, run.out, run.checkpoint))
    return spark.read.schema(out.schema).parquet(run.out)


def event_time_session_stream(spark: SparkSession, base: str) -> DataFrame:
    """Keyed event-time sessions (5 s gap, no watermark delay), closed sessions in append mode."""
    run = Run(spark, "event_time_session_stream")
    valid = _timed_event_stream(spark, base, "0 seconds")
    sums = valid.groupBy("key", F.session_window("event_time", "5 seconds").alias("s")).agg(
        F.sum(F.col("n").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("records")
    )
    out = sums.select("key", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "total", "records")
    await_done(start_file_sink(out, run.out, run.checkpoint))
    return spark.read.schema(out.schema).parquet(run.out)


def sliding_event_time_stream(
    spark: SparkSession, base: str, run_dir: str | None = None, max_files: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Keyed 10 s event-time sums every 5 s, 2 s watermark, closed windows in append mode.

    A record that comes late counts in those of its two windows that are still open.
    """
    run = Run(spark, "sliding_event_time_stream", run_dir)
    lines = dedup_records(stream_table(spark, base, "timed_lines", max_files))
    valid = parse_timed(lines).filter("ok").filter(F.col("epoch_ms").between(*CALENDAR_MS))
    sums = valid.withWatermark("event_time", "2 seconds").groupBy("key", F.window("event_time", "10 seconds", "5 seconds").alias("w"))
    totals = sums.agg(F.sum(F.col("n").cast("bigint")).alias("total"))
    out = totals.select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total")
    await_done(start_file_sink(out, run.out, run.checkpoint))
    return spark.read.schema(out.schema).parquet(run.out)


# --- arrival-time streams ---------------------------------------------------------------------------

def keyed_arrival_tumbling_stream(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Sum of ``n`` per key and 5 s window of recorded arrival time, updated as records come in; none is too late."""
    run = Run(spark, "keyed_arrival_tumbling_stream", run_dir)
    valid = parse_pairs(_records(spark, base, "pair_lines")).filter("ok")
    sums = valid.groupBy("key", F.window("arrival_ts", "5 seconds").alias("w")).agg(F.sum(F.col("n").cast("bigint")).alias("total"))
    out = sums.select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total")
    await_done(start_upsert_log(out, ["key", "window_start"], run.out, run.checkpoint))
    return read_upsert_log(spark, run.out, ["key", "window_start"], out.schema).select("key", "window_start", "window_end", "total")


# --- live processing-time streams ------------------------------------------------------------------

def _open_windows(query: StreamingQuery) -> int | None:
    """State rows that hold an open window or session, from the last progress report (None if unknown)."""
    progress = query.lastProgress
    if not progress:
        return None
    ops = [op for op in progress.get("stateOperators") or [] if "dedup" not in op.get("operatorName", "").lower()]
    if not ops:
        return None
    return sum(op.get("numRowsTotal", 0) for op in ops)


def _closed_live(run: Run, windows: DataFrame, trigger: str, max_wait_s: float) -> DataFrame:
    """Run a stream on the live clock until its input is read and every window has closed."""
    query = start_file_sink(windows, run.out, run.checkpoint, trigger=trigger)
    try:
        deadline = time.monotonic() + max_wait_s
        while time.monotonic() < deadline and query.isActive:
            progress = query.lastProgress
            idle = progress is not None and not query.status["isDataAvailable"] and progress["numInputRows"] == 0
            if idle and _open_windows(query) == 0:
                break
            time.sleep(0.5)
        else:
            if query.isActive:
                raise TimeoutError(f"sessions were still open after {max_wait_s} s; closed ones are in {run.out}")
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return run.spark.read.schema(windows.schema).parquet(run.out)


def live_arrival_tumbling_sum(
    spark: SparkSession, base: str, size_ms: int = 5_000, trigger: str = "1 second", max_wait_s: float = 900.0
) -> DataFrame:
    """Sum of all numbers per 5 s window of the live clock; a timer closes each window, also when input stops."""
    ship_package(spark)
    valid = parse_numbers(_records(spark, base, "number_lines")).filter("ok").select(F.lit("all").alias("stream"), "n")
    windows = live_windows(valid, ["stream"], "n", size_ms)
    return _closed_live(Run(spark, "live_arrival_tumbling_sum"), windows, trigger, max_wait_s).drop("stream")


def live_arrival_session_close(
    spark: SparkSession, base: str, gap_ms: int = 5_000, trigger: str = "1 second", max_wait_s: float = 900.0
) -> DataFrame:
    """Keyed processing-time sessions on the live clock, closed by a timeout
    ``gap_ms`` after the key's last arrival; waits until all have closed, and
    fails if they haven't after ``max_wait_s``."""
    ship_package(spark)
    valid = parse_timed(_records(spark, base, "timed_lines"), time_field=False).filter("ok").select("line_id", "key", "n")
    sessions = live_sessions(valid, ["key"], "n", gap_ms)
    return _closed_live(Run(spark, "live_arrival_session_close"), sessions, trigger, max_wait_s)


# --- reference SQL (DuckDB) for the final results ---------------------------------------------------

WORD_RUNNING_COUNT_SQL = f"""
WITH {q.WORD_TOKENS}
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS total
FROM word_tokens
"""

STATEFUL_WORD_RUNNING_COUNT_SQL = f"""
WITH {q.WORD_TOKENS}
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS count
FROM word_tokens
"""

KEY_TOTALS_STREAM_LATEST_SQL = f"""
WITH {q.TIMED_VALID}
SELECT key, CAST(sum(n) AS BIGINT) AS total, count(*) AS records FROM timed_valid GROUP BY key
"""

WORD_COUNT_STREAM_LATEST_SQL = f"""
WITH {q.WORD_TOKENS}
SELECT word, count(*) AS count FROM word_tokens GROUP BY word
"""

RESUMABLE_LINE_COUNT_SQL = """
SELECT value AS line, count(*) AS count
FROM (SELECT DISTINCT line_id, value FROM word_lines) WHERE NOT starts_with(value, 'halt') GROUP BY 1
"""

LINE_COUNT_CHANGED_JOB_SQL = """
SELECT value AS line, count(*) AS count, max(arrival_ts) FILTER (arrival_ts >= '2024-03-08 00:00:00+00') AS last_seen
FROM (SELECT DISTINCT line_id, arrival_ts, value FROM word_lines) WHERE NOT starts_with(value, 'halt') GROUP BY 1
"""

KAFKA_RESUMABLE_WORD_COUNT_SQL = f"""
WITH decoded AS (SELECT try(decode(value)) AS txt FROM activity_messages)
SELECT word, count(*) AS count FROM (SELECT unnest({q.split('txt', ' ')}) AS word FROM decoded WHERE txt IS NOT NULL)
GROUP BY word
"""

GLOBAL_COUNT_WINDOW_STREAM_SQL = GLOBAL_COUNT_WINDOW_SUM_SQL

KEYED_COUNT_WINDOW_STREAM_SQL = KEYED_COUNT_WINDOW_SUM_SQL.replace(
    ", min(line_id) AS first_line_id, max(line_id) AS last_line_id", ""
)

PARSED_LINES_STREAM_SINK_SQL = f"""
WITH {q.TIMED_VALID}
SELECT line_id, t AS epoch_ms, key, n AS value FROM timed_valid
"""

KAFKA_ACTIVITY_PARQUET_SINK_SQL = f"""
WITH parts AS (
  SELECT "partition", "offset", "timestamp", {q.split('txt', ',')} AS f
  FROM (SELECT *, try(decode(value)) AS txt FROM activity_messages) WHERE txt IS NOT NULL
), current AS (
  SELECT id, name FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM (SELECT DISTINCT * FROM activity_mapping)
  ) WHERE rn = 1
)
SELECT p."partition", p."offset", p."timestamp", f[1] AS user_id, f[2] AS act_id, c.name AS act_name, f[3] AS act_time
FROM parts p LEFT JOIN current c ON p.f[2] = c.id
WHERE len(f) >= 3
"""

ACTIVITY_NAME_ENRICHMENT_STREAM_SQL = ACTIVITY_NAME_ENRICHMENT_SQL

WORD_RECORD_REDUCE_STREAM_SQL = WORD_RECORD_RUNNING_REDUCE_SQL

BUCKET_TOTAL_STREAM_SQL = BUCKET_SHARED_TOTAL_SQL

KEYED_ARRIVAL_TUMBLING_STREAM_SQL = KEYED_ARRIVAL_TUMBLING_SUM_SQL
