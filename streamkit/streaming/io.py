"""Streaming sources and sinks.

Sources give the same columns as the batch readers, so every operator in
the library runs on both.  Sinks are exactly once:

* :func:`start_file_sink` appends rows to a Parquet (or text) folder through
  Spark's file sink, whose commit log lets readers see each micro-batch once
  even after a restart.
* :func:`start_upsert_log` keeps the latest value per key for update-mode
  results.  Each micro-batch writes its changed rows once, and now and then
  the latest row of every key; :func:`read_upsert_log` reads the last such
  snapshot and what changed since.  Nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def _file_system(spark: SparkSession, path: str):
    """Spark's file system for ``path``, and the path in its terms."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    files, found = _file_system(spark, path)
    return files.exists(found)


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of Parquet table ``name`` stored as ``<base>/<name>.parquet``.

    The table may be a folder of part files, or one file.  Files added to the
    folder later, or under the file's name, are picked up as they come.
    """
    path = f"{base.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files, found = _file_system(spark, path)
    if files.getFileStatus(found).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def stream_parquet(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files arriving in ``folder``: one ``value`` row per line.

    New files are listed each trigger; the checkpoint records which files
    were read, so a restart never reads a file twice.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket (for demonstrations: a socket cannot be
    replayed, so a restarted query loses what it had not checkpointed)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def dedup_records(stream: DataFrame, key: str = "line_id", time_col: str = "arrival_ts", delay: str | None = None) -> DataFrame:
    """One row per ``key`` on a stream; copies share ``time_col``.

    Every key is remembered, so no record is lost however late it comes; keep
    the state in RocksDB when there are many (see the README).  If copies are
    known to come within some time of each other, ``delay`` bounds the state:
    a key is then forgotten once the watermark on ``time_col`` passes its time
    by ``delay``, and **records that come later than that are dropped**.
    """
    if delay is None:
        return stream.dropDuplicates([key])
    return stream.withWatermark(time_col, delay).dropDuplicates([key, time_col])


def _trigger(writer, trigger: str | None):
    if trigger in (None, "available_now"):
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def start_file_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = None,
    fmt: str = "parquet",
    output_mode: str = "append",
    query_name: str | None = None,
) -> StreamingQuery:
    """Append the stream's rows to ``path`` exactly once.

    ``trigger`` is ``None``/``"available_now"`` (process what is there and
    stop), ``"once"`` or an interval such as ``"5 seconds"``.
    """
    writer = df.writeStream.format(fmt).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger).start(path)


def start_state_only(df: DataFrame, checkpoint: str, output_mode: str, trigger: str | None = None) -> StreamingQuery:
    """Run a stream for the state that it keeps in ``checkpoint``; its rows go nowhere."""
    return _trigger(df.writeStream.format("noop").outputMode(output_mode).option("checkpointLocation", checkpoint), trigger).start()


def write_once(spark: SparkSession, folder: str, rows: Callable[[], DataFrame] | None = None) -> str:
    """Write ``rows()`` below ``folder`` unless that was done in full before; returns where they are.

    An attempt that broke off stays as it is, and the next one gets a folder of its own.
    """
    attempt = 0
    while path_exists(spark, made := f"{folder}/attempt={attempt}"):
        if path_exists(spark, f"{made}/_SUCCESS"):
            return made
        attempt += 1
    if rows is None:
        raise FileNotFoundError(f"nothing was written in full below {folder}")
    rows().write.parquet(made)
    return made


def start_batches(
    df: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Start a stream that hands each micro-batch and its id to ``write_batch``."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _trigger(writer, trigger).start()


def start_batch_sink(
    df: DataFrame, change: Callable[[DataFrame], DataFrame], path: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Append ``change(rows)`` of each micro-batch to ``path``, once.

    ``change`` runs anew for every micro-batch, so tables that it reads are as
    they are stored at that time.  A micro-batch that was written in full is
    not written again when it is replayed, also if those tables have changed
    since; one that broke off is written anew as a further attempt.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.sparkSession, f"{path}/batch_id={batch_id}", lambda: change(batch))

    return start_batches(df, write_batch, checkpoint, trigger)


def _written(spark: SparkSession, path: str, schema: StructType, after: int = -1) -> DataFrame:
    """Rows of the micro-batches later than ``after``, each from its last attempt, with their ``batch_id``."""
    placed = StructType([*schema]).add("batch_id", "long").add("attempt", "integer")
    if not path_exists(spark, path):
        return spark.createDataFrame([], placed).drop("attempt")
    rows = spark.read.schema(placed).parquet(path).where(F.col("batch_id") > after)
    last = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return rows.join(last, ["batch_id", "attempt"], "left_semi").drop("attempt")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows that :func:`start_batch_sink` has written: each micro-batch's last attempt."""
    return _written(spark, path, schema).drop("batch_id")


def start_upsert_log(
    df: DataFrame, keys: Sequence[str], path: str, checkpoint: str, trigger: str | None = None, snapshot_every: int = 50
) -> StreamingQuery:
    """Write an update-mode stream of one row per changed key as a log.

    Every ``snapshot_every`` micro-batches the latest rows of all keys are
    written too, so that reading the log doesn't take longer as it grows.
    """
    schema = df.schema

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_once(spark, f"{path}/changes/batch_id={batch_id}", lambda: batch)
        if (batch_id + 1) % snapshot_every == 0:
            write_once(spark, f"{path}/snapshots/batch_id={batch_id}", lambda: read_upsert_log(spark, path, keys, schema))

    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _trigger(writer, trigger).start()


def _last_snapshot(spark: SparkSession, path: str) -> tuple[int, DataFrame] | None:
    """The last snapshot that was written in full, and the micro-batch that wrote it."""
    files, found = _file_system(spark, f"{path}/snapshots")
    if not files.exists(found):
        return None
    ids = (int(s.getPath().getName().removeprefix("batch_id=")) for s in files.listStatus(found))
    for batch_id in sorted(ids, reverse=True):
        try:
            return batch_id, spark.read.parquet(write_once(spark, f"{path}/snapshots/batch_id={batch_id}"))
        except FileNotFoundError:
            continue
    return None


def read_upsert_log(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """The latest row per key of an upsert log; an empty table if nothing was written yet."""
    snapshot = _last_snapshot(spark, path)
    if snapshot is None:
        rows = _written(spark, f"{path}/changes", schema)
    else:
        at, earlier = snapshot
        rows = _written(spark, f"{path}/changes", schema, after=at).unionByName(earlier.withColumn("batch_id", F.lit(at).cast("long")))
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*schema.names), "batch_id").alias("_latest"))
    return latest.select("_latest.*")


def await_done(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
