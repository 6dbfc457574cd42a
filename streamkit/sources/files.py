"""Bounded text and Parquet input and output.

Text folders hold one record per line.  Writing in overwrite mode replaces
the folder's earlier content; reading a folder back gives one row per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.session import fresh_dir


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as lines: one ``value`` row per line, without the line break.

    ``lineSep`` is pinned to ``\\n`` so a ``\\r`` that belongs to a value is
    kept as written.
    """
    return spark.read.option("lineSep", "\n").text(path)


def write_lines(df: DataFrame, path: str, line: str | Column = "value", mode: str = "overwrite") -> str:
    """Write one text line per row into the folder ``path`` (overwrite by default).

    Values must not contain a line break, or they would read back as more
    than one line.
    """
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.cast("string").alias("value")).write.mode(mode).option("lineSep", "\n").text(path)
    return path


def write_quarantine(df: DataFrame, name: str) -> str:
    """Append rejected rows to a fresh Parquet folder under the working folder."""
    path = fresh_dir(df.sparkSession, f"quarantine/{name}")
    df.write.mode("append").parquet(path)
    return path
