"""Cut points for the range-split order operators, read from raw tables.

A narrow scan of one order column (plus a sketch) is far cheaper than
sampling the parsed, de-duplicated rows the operators work on, and cut
points only affect how the work is spread, never the result.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from streamkit.operators.ordered import source_bounds
from streamkit.sources.tables import read_table


def line_bounds(spark: SparkSession, base: str, table: str) -> list:
    """Cut points of ``line_id`` (arrival order) of a line table."""
    return source_bounds(read_table(spark, base, table, ["line_id"]), "line_id")


def epoch_bounds(spark: SparkSession, base: str, table: str = "timed_lines") -> list:
    """Cut points of the epoch-millisecond field of timed lines."""
    raw = read_table(spark, base, table, ["value"])
    epoch = F.split_part(F.col("value"), F.lit(","), F.lit(1)).try_cast("bigint")
    return source_bounds(raw, epoch)


def arrival_bounds(spark: SparkSession, base: str, table: str) -> list:
    """Cut points of the arrival time (microseconds) of a line table."""
    return source_bounds(read_table(spark, base, table, ["arrival_ts"]), F.unix_micros("arrival_ts"))
