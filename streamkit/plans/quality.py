"""Feed quality: how many records of each line table fail their parse rule."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.operators.parse import parse_numbers, parse_pairs, parse_positions, parse_timed
from streamkit.plans import sqltext as q
from streamkit.sources.tables import read_table

PARSERS = {
    "timed_lines": parse_timed,
    "pair_lines": parse_pairs,
    "number_lines": parse_numbers,
    "position_lines": parse_positions,
}


def rejected_line_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per table and host: records and records that fail the table's rule.

    Each table is reduced to ``(line_id, host, ok)`` first; the four narrow
    results are unioned, de-duplicated per table and line, and counted.
    """
    parts = []
    for name, parse in PARSERS.items():
        raw = read_table(spark, base, name, ["line_id", "host", "value"])
        parts.append(parse(raw).select(F.lit(name).alias("table_name"), "line_id", "host", "ok"))
    checked = reduce(DataFrame.unionByName, parts).dropDuplicates(["table_name", "line_id"])
    return checked.groupBy("table_name", "host").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(~F.col("ok"), 1)).alias("rejected")
    )


REJECTED_LINE_SUMMARY_SQL = f"""
WITH t AS (
  SELECT 'timed_lines' AS table_name, line_id, host, value, {q.split('value', ',')} AS f FROM (SELECT DISTINCT line_id, host, value FROM timed_lines)
), p AS (
  SELECT 'pair_lines' AS table_name, line_id, host, value, {q.split('value', ' ')} AS f FROM (SELECT DISTINCT line_id, host, value FROM pair_lines)
), n AS (
  SELECT 'number_lines' AS table_name, line_id, host, value FROM (SELECT DISTINCT line_id, host, value FROM number_lines)
), o AS (
  SELECT 'position_lines' AS table_name, line_id, host, value, {q.split('value', ',')} AS f FROM (SELECT DISTINCT line_id, host, value FROM position_lines)
), checked AS (
  SELECT table_name, host, NOT (len(f) >= 3 AND {q.int64('f[1]')} AND {q.int32('f[3]')}) AS bad FROM t
  UNION ALL SELECT table_name, host, NOT (len(f) >= 2 AND {q.int32('f[2]')}) FROM p
  UNION ALL SELECT table_name, host, NOT {q.int32('value')} FROM n
  UNION ALL SELECT table_name, host, NOT (len(f) >= 3 AND {q.decimal('f[2]')} AND {q.decimal('f[3]')}) FROM o
)
SELECT table_name, host, count(*) AS records, count(*) FILTER (WHERE bad) AS rejected FROM checked GROUP BY ALL
"""
