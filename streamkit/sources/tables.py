"""Read stored tables and turn raw line rows into records.

Line tables carry one row per received line; a re-sent batch repeats rows
with the same ``line_id``.  :func:`records` keeps one row per ``line_id``:
a hash aggregate with a map-side partial step, so copies of one task's rows
don't move and the rest spreads evenly however skewed the line contents are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a stored table, projecting ``columns`` so the scan prunes the rest."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def records(df: DataFrame) -> DataFrame:
    """One row per record: rows that share a ``line_id`` are copies, equal in every column.

    Comparing whole rows lets Spark aggregate by hash; keeping the first row of
    each id would sort them before and after the shuffle.
    """
    return df.distinct()


def read_records(
    spark: SparkSession, base: str, name: str, columns: Sequence[str] = ("line_id", "value")
) -> DataFrame:
    """Read a line table as records with only ``columns``."""
    return records(read_table(spark, base, name, columns))
