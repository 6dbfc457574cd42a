"""DuckDB SQL fragments used to state expected results of the jobs.

The reference SQL beside each job is an independent statement of what the
job returns, written for DuckDB over the same tables registered as views.
These helpers spell out the shared line rules once.
"""

from __future__ import annotations


def split(expr: str, sep: str) -> str:
    """Java-style split: trailing empty fields dropped, '' gives [''], only separators give []."""
    return (
        f"(CASE WHEN {expr} = '' THEN ['']::VARCHAR[] "
        f"WHEN rtrim({expr}, '{sep}') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({expr}, '{sep}'), '{sep}') END)"
    )


def int32(expr: str) -> str:
    return f"(coalesce(regexp_full_match({expr}, '[+-]?[0-9]+'), false) AND TRY_CAST({expr} AS INTEGER) IS NOT NULL)"


def int64(expr: str) -> str:
    return f"(coalesce(regexp_full_match({expr}, '[+-]?[0-9]+'), false) AND TRY_CAST({expr} AS BIGINT) IS NOT NULL)"


def decimal(expr: str) -> str:
    return f"coalesce(regexp_full_match({expr}, '[+-]?[0-9]+(\\.[0-9]+)?'), false)"


def floor_to(expr: str, size: int) -> str:
    """Round a number down to a multiple of ``size`` (also for negatives)."""
    return f"({expr} - (({expr} % {size}) + {size}) % {size})"


def ms_ts(expr: str) -> str:
    return f"make_timestamp(({expr}) * 1000)"


# Valid timed records (one per line_id): line_id, t (epoch ms), key, n.
TIMED_VALID = f"""
timed_parts AS (
  SELECT line_id, arrival_ts, {split('value', ',')} AS f FROM (SELECT DISTINCT line_id, arrival_ts, value FROM timed_lines)
),
timed_valid AS (
  SELECT line_id, arrival_ts, CAST(f[1] AS BIGINT) AS t, f[2] AS key, CAST(f[3] AS INTEGER) AS n
  FROM timed_parts
  WHERE len(f) >= 3 AND {int64('f[1]')} AND {int32('f[3]')}
)"""

# Valid pair records: line_id, arrival_ts, key, n.
PAIR_VALID = f"""
pair_parts AS (
  SELECT line_id, arrival_ts, {split('value', ' ')} AS f FROM (SELECT DISTINCT line_id, arrival_ts, value FROM pair_lines)
),
pair_valid AS (
  SELECT line_id, arrival_ts, f[1] AS key, CAST(f[2] AS INTEGER) AS n
  FROM pair_parts WHERE len(f) >= 2 AND {int32('f[2]')}
)"""

# Valid number records: line_id, arrival_ts, n.
NUMBER_VALID = f"""
number_valid AS (
  SELECT line_id, arrival_ts, CAST(value AS INTEGER) AS n
  FROM (SELECT DISTINCT line_id, arrival_ts, value FROM number_lines)
  WHERE {int32('value')}
)"""

# Space-separated tokens of word lines: line_id, arrival_ts, pos (0-based), word.
WORD_TOKENS = f"""
word_records AS (SELECT DISTINCT line_id, arrival_ts, value FROM word_lines),
word_tokens AS (
  SELECT line_id, arrival_ts, CAST(generate_subscripts(f, 1) - 1 AS INTEGER) AS pos, unnest(f) AS word
  FROM (SELECT line_id, arrival_ts, {split('value', ' ')} AS f FROM word_records)
)"""
