"""Jobs over activity messages of the ``user-activity`` topic and the
activity mapping dimension.

A message value is ``user_id,act_id,act_time`` in UTF-8.  The mapping holds
``id, name, version, updated_at``; an id's current name is the name on its
highest version.  Lookups are exact: case and spaces matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.functions.render import ACTIVITY, render
from streamkit.operators.enrich import current_rows, lookup
from streamkit.operators.parse import parse_activities
from streamkit.plans import sqltext as q
from streamkit.sources.files import write_quarantine
from streamkit.sources.kafka import decode_messages, recorded_topic
from streamkit.sources.tables import read_table, table_path

def messages(spark: SparkSession, base: str) -> DataFrame:
    return recorded_topic(spark, table_path(base, "activity_messages"))


def mapping(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "activity_mapping", ["id", "name", "version", "updated_at"])


def current_names(dim: DataFrame) -> DataFrame:
    """``id, version, name, updated_at`` for the highest version of every id."""
    return current_rows(dim, "id", "version", ["name", "updated_at"])


def with_names(parsed: DataFrame, dim: DataFrame) -> DataFrame:
    """Add ``act_name`` (current name of ``act_id``; null on a miss)."""
    names = current_names(dim).select("id", F.col("name").alias("act_name"))
    return lookup(parsed, names, "act_id", "id")


def enrich_activities(msgs: DataFrame, dim: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse messages and look up names: ``(enriched, rejected)``.

    Rejected messages are undecodable or have fewer than three fields.
    """
    parsed = parse_activities(msgs)
    good, bad = parsed.filter("ok"), parsed.filter(~F.col("ok"))
    enriched = with_names(good, dim).withColumn(
        "text", render(ACTIVITY, "user_id", "act_name", "act_time")
    )
    return enriched, bad


# --- decoding -------------------------------------------------------------------------

def kafka_value_decode(spark: SparkSession, base: str) -> DataFrame:
    """Messages with UTF-8 key and value text; undecodable ones go to a quarantine folder."""
    decoded = decode_messages(messages(spark, base))
    write_quarantine(decoded.filter("NOT decodable").select("partition", "offset", "key", "value"), "activity_messages")
    return decoded.filter("decodable").select(
        "partition", "offset", "timestamp", F.col("key_text").alias("key"), F.col("value_text").alias("value")
    )


KAFKA_VALUE_DECODE_SQL = """
SELECT "partition", "offset", "timestamp", try(decode(key)) AS key, try(decode(value)) AS value
FROM activity_messages
WHERE try(decode(value)) IS NOT NULL AND (key IS NULL OR try(decode(key)) IS NOT NULL)
"""


def parse_activity_values(spark: SparkSession, base: str) -> DataFrame:
    """Every message with ``ok`` and its ``user_id, act_id, act_time``."""
    return parse_activities(messages(spark, base)).select("partition", "offset", "ok", "user_id", "act_id", "act_time")


_PARTS = f"""
parts AS (
  SELECT "partition", "offset", "timestamp", {q.split('txt', ',')} AS f, txt IS NOT NULL AS decoded
  FROM (SELECT *, try(decode(value)) AS txt FROM activity_messages)
)"""

PARSE_ACTIVITY_VALUES_SQL = f"""
WITH {_PARTS}
SELECT "partition", "offset", coalesce(decoded AND len(f) >= 3, false) AS ok,
       CASE WHEN decoded AND len(f) >= 3 THEN f[1] END AS user_id,
       CASE WHEN decoded AND len(f) >= 3 THEN f[2] END AS act_id,
       CASE WHEN decoded AND len(f) >= 3 THEN f[3] END AS act_time
FROM parts
"""


# --- dimension ------------------------------------------------------------------------

def current_activity_names(spark: SparkSession, base: str) -> DataFrame:
    """One current row per activity id."""
    return current_names(mapping(spark, base)).select("id", "version", "name", "updated_at")


_CURRENT = """
current AS (
  SELECT id, version, name, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM (SELECT DISTINCT * FROM activity_mapping)
  ) WHERE rn = 1
)"""

CURRENT_ACTIVITY_NAMES_SQL = f"WITH {_CURRENT} SELECT id, version, name, updated_at FROM current"


# --- enrichment and reports ---------------------------------------------------------------

def activity_records(spark: SparkSession, base: str) -> DataFrame:
    """Enriched activity records (batch form of the Kafka enrichment job)."""
    enriched, _ = enrich_activities(messages(spark, base), mapping(spark, base))
    return enriched.select("partition", "offset", "user_id", "act_name", "act_time", "text")


ACTIVITY_NAME_ENRICHMENT_SQL = f"""
WITH {_PARTS}, {_CURRENT}
SELECT p."partition", p."offset", f[1] AS user_id, c.name AS act_name, f[3] AS act_time,
       'ActivityBean( userId = ' || f[1] || ', actName = ' || coalesce(c.name, 'null') || ', actTime = ' || f[3] || ' )' AS text
FROM parts p LEFT JOIN current c ON p.f[2] = c.id
WHERE decoded AND len(f) >= 3
"""


def activity_counts_per_name_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Messages per message-time hour and current activity name.

    Messages are counted per ``(act_id, hour)`` before the lookup, so the
    join moves one row per id and hour, not one per message.
    """
    parsed = parse_activities(messages(spark, base)).filter("ok")
    per_id = parsed.groupBy("act_id", F.window("timestamp", "1 hour").start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n")
    )
    named = with_names(per_id, mapping(spark, base))
    return named.groupBy("hour_start", "act_name").agg(F.sum("n").alias("messages"))


ACTIVITY_COUNTS_PER_NAME_HOURLY_SQL = f"""
WITH {_PARTS}, {_CURRENT}
SELECT date_trunc('hour', p."timestamp") AS hour_start, c.name AS act_name, count(*) AS messages
FROM parts p LEFT JOIN current c ON p.f[2] = c.id
WHERE decoded AND len(f) >= 3
GROUP BY ALL
"""


def activity_lookup_misses(spark: SparkSession, base: str) -> DataFrame:
    """Activity ids without any mapping row, with message count and first and last time."""
    parsed = parse_activities(messages(spark, base)).filter("ok")
    per_id = parsed.groupBy("act_id").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
    ids = mapping(spark, base).select(F.col("id").alias("act_id")).distinct()
    return per_id.join(ids, "act_id", "left_anti")


ACTIVITY_LOOKUP_MISSES_SQL = f"""
WITH {_PARTS}
SELECT f[2] AS act_id, count(*) AS messages, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM parts WHERE decoded AND len(f) >= 3 AND f[2] NOT IN (SELECT id FROM activity_mapping WHERE id IS NOT NULL)
GROUP BY 1
"""
