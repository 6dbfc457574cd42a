"""Dimension tables from a relational database, read in parallel ranges.

:func:`read_dimension` splits the table on a numeric (or date) column into
``num_partitions`` ranges between its smallest and largest value, one JDBC
query per range, so executors read it in parallel.  Without a numeric
column, ``predicates`` (one WHERE clause per partition) split it instead.
Spark does not push join keys into JDBC, so a stream-static join re-reads
the whole table every micro-batch: that keeps lookups current, and a large
dimension should be snapshotted to Parquet instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple:
    """Smallest and largest value of ``column`` (one small query)."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return row["lo"], row["hi"]


def read_dimension(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    *,
    partition_column: str | None = None,
    num_partitions: int = 8,
    predicates: Sequence[str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` over JDBC in parallel ranges."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    if partition_column:
        lo, hi = column_bounds(spark, url, table, partition_column, props)
        if lo is not None and hi is not None and lo != hi:
            return spark.read.jdbc(
                url, table, column=partition_column, lowerBound=lo, upperBound=hi,
                numPartitions=num_partitions, properties=props,
            )
    return spark.read.jdbc(url, table, properties=props)


def read_snapshot(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """A stored Parquet copy of a dimension table, read in parallel file splits."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def typed_mapping(df: DataFrame) -> DataFrame:
    """The activity mapping with its column types fixed."""
    return df.select(
        F.col("id").cast("string"),
        F.col("name").cast("string"),
        F.col("version").cast("int"),
        F.col("updated_at").cast("timestamp"),
    )
