"""Input and output jobs: text round trips, line streams from a folder, the
shard file tail and dimension reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.operators.validate import fail_on_marker
from streamkit.session import fresh_dir, ship_package
from streamkit.sources.files import read_lines, write_lines
from streamkit.sources.jdbc import read_snapshot, typed_mapping
from streamkit.sources.tables import read_table, table_path
from streamkit.streaming.io import await_done, start_file_sink, stream_lines
from streamkit.streaming.tail import FileTailSource

MARKER = "halt"


def text_lines_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Write every timed line to a text folder (overwrite) and read it back."""
    lines = read_table(spark, base, "timed_lines", ["value"])
    path = fresh_dir(spark, "text_round_trip")
    write_lines(lines, path)
    return read_lines(spark, path)


TEXT_LINES_ROUND_TRIP_SQL = "SELECT value FROM timed_lines"


def mapping_table_read(spark: SparkSession, base: str) -> DataFrame:
    """The activity mapping dimension with fixed types, as stored.

    Reads the stored copy of the table; :func:`streamkit.sources.jdbc.read_dimension`
    reads the same table from a database in parallel ranges.
    """
    return typed_mapping(read_snapshot(spark, table_path(base, "activity_mapping")))


MAPPING_TABLE_READ_SQL = "SELECT id, name, version, updated_at FROM activity_mapping"


# --- line stream from a folder ----------------------------------------------------------

class LineStream:
    """A resumable stream of the lines of text files arriving in ``folder``,
    appended to a Parquet folder exactly once."""

    def __init__(self, spark: SparkSession, folder: str, root: str | None = None, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.folder = folder
        self.root = root or fresh_dir(spark, "line_stream")
        self.out = f"{self.root}/out"
        self.checkpoint = f"{self.root}/checkpoint"
        self.max_files = max_files_per_trigger

    def run_available(self) -> None:
        """Process the files present now, then stop (resumes from the checkpoint)."""
        lines = stream_lines(self.spark, self.folder, self.max_files)
        await_done(start_file_sink(lines, self.out, self.checkpoint))

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.out).select("value")


# --- shard file tail ---------------------------------------------------------------------------

def register_tail(spark: SparkSession) -> None:
    """Make the ``file_tail`` stream format available in this session.

    The source's module is pickled by value, because the Python process that
    plans a data source does not load files shipped with ``addPyFile``.
    """
    from pyspark import cloudpickle

    from streamkit.streaming import tail

    ship_package(spark)
    cloudpickle.register_pickle_by_value(tail)
    spark.dataSource.register(FileTailSource)


class ShardTail:
    """Complete lines of growing ``<shard>.txt`` files in ``folder`` with shard
    and byte offset, appended exactly once to a Parquet folder.  Offsets are
    saved in the checkpoint at every trigger, so each run resumes where the
    previous one stopped."""

    def __init__(self, spark: SparkSession, folder: str, root: str | None = None, trigger: str = "1 second"):
        register_tail(spark)
        self.spark = spark
        self.folder = folder
        self.root = root or fresh_dir(spark, "shard_tail")
        self.out = f"{self.root}/out"
        self.checkpoint = f"{self.root}/checkpoint"
        self.trigger = trigger

    def stream(self) -> DataFrame:
        return self.spark.readStream.format("file_tail").option("path", self.folder).load()

    def run_available(self) -> None:
        """Read everything complete so far, then stop."""
        query = start_file_sink(self.stream(), self.out, self.checkpoint, trigger=self.trigger)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        if query.exception() is not None:
            raise query.exception()

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.out).select(
            F.col("shard").cast("int"), F.col("offset").cast("bigint"), "value"
        )


def gated_line_stream(spark: SparkSession, folder: str, root: str) -> None:
    """Pass the lines arriving in ``folder`` through a gate that fails the
    query on a line starting with ``halt``; raises that failure."""
    lines = fail_on_marker(stream_lines(spark, folder), MARKER)
    await_done(start_file_sink(lines, f"{root}/out", f"{root}/checkpoint"))
