"""Reverse-geocoding jobs over ``user_id,lat,lng`` position lines.

The geocoding service is given by its recorded replies (``request, status,
body, elapsed_ms``), which the concurrent job's client gets as its answers.  A request is ``<lng>,<lat>``, longitude first, each as
written in the line.  The blocking client gives up after 3 s (its socket
timeout); the concurrent client has a 1 s deadline per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.functions.render import LOCATION, render
from streamkit.operators.enrich import http_enrich, province, recorded_service, replay_replies, request_text, with_reply
from streamkit.operators.parse import parse_positions
from streamkit.operators.validate import quarantine
from streamkit.session import ship_package
from streamkit.sources.files import write_quarantine
from streamkit.sources.tables import read_records, read_table

CLIENT_TIMEOUT_MS = 3_000
DEADLINE_MS = 1_000


def utc_day(ts: str) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def position_records(spark: SparkSession, base: str, columns=("line_id", "value")) -> DataFrame:
    return parse_positions(read_records(spark, base, "position_lines", list(columns)))


def replies(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "geo_replies", ["request", "status", "body", "elapsed_ms"])


def _valid_with_request(spark: SparkSession, base: str, columns=("line_id", "value")) -> DataFrame:
    parsed = position_records(spark, base, columns)
    good, bad = quarantine(parsed, ~F.col("ok"))
    write_quarantine(bad.select("line_id", "value"), "position_lines")
    return good.withColumn("request", request_text("lng_text", "lat_text"))


# --- parsing and reply extraction ------------------------------------------------

def parse_position_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every position record with ``ok`` and ``user_id, lat, lng``."""
    return position_records(spark, base).select("line_id", "ok", "user_id", "lat", "lng")


_SPLIT = "(CASE WHEN value = '' THEN ['']::VARCHAR[] WHEN rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END)"
_DEC = "coalesce(regexp_full_match({x}, '[+-]?[0-9]+(\\.[0-9]+)?'), false)"
_POS_OK = f"(len(f) >= 3 AND {_DEC.format(x='f[2]')} AND {_DEC.format(x='f[3]')})"

PARSE_POSITION_LINES_SQL = f"""
WITH parts AS (SELECT line_id, {_SPLIT} AS f FROM (SELECT DISTINCT line_id, value FROM position_lines))
SELECT line_id, {_POS_OK} AS ok,
       CASE WHEN {_POS_OK} THEN f[1] END AS user_id,
       CASE WHEN {_POS_OK} THEN CAST(f[2] AS DOUBLE) END AS lat,
       CASE WHEN {_POS_OK} THEN CAST(f[3] AS DOUBLE) END AS lng
FROM parts
"""

_PATH = "'$.regeocode.addressComponent.province'"
# Province of a recorded reply (status 200, valid JSON, string kept, other JSON compact).
_PROVINCE = f"""(CASE WHEN status = 200 AND json_valid(body) THEN
   CASE WHEN json_type(body, {_PATH}) = 'VARCHAR' THEN json_extract_string(body, {_PATH})
        WHEN json_type(body, {_PATH}) IS NULL OR json_type(body, {_PATH}) = 'NULL' THEN NULL
        ELSE CAST(json_extract(body, {_PATH}) AS VARCHAR) END END)"""


def reply_province_extract(spark: SparkSession, base: str) -> DataFrame:
    """Province of every recorded reply, null when unusable."""
    return replies(spark, base).select("request", province("status", "body").alias("location"))


REPLY_PROVINCE_EXTRACT_SQL = f"SELECT request, {_PROVINCE} AS location FROM geo_replies"


# --- enrichment ----------------------------------------------------------------------

def position_province_blocking(spark: SparkSession, base: str) -> DataFrame:
    """Each valid record with its province (3 s client timeout) and a rendered line."""
    valid = _valid_with_request(spark, base)
    enriched = replay_replies(valid, "request", replies(spark, base), timeout_ms=CLIENT_TIMEOUT_MS)
    return enriched.select(
        "line_id", "user_id", "lat", "lng", "location", render(LOCATION, "user_id", "location").alias("text")
    )


_ENRICHED = f"""
WITH parts AS (SELECT line_id, arrival_ts, {_SPLIT} AS f FROM (SELECT DISTINCT line_id, arrival_ts, value FROM position_lines)),
valid AS (SELECT line_id, arrival_ts, f[1] AS user_id, CAST(f[2] AS DOUBLE) AS lat, CAST(f[3] AS DOUBLE) AS lng,
                 f[3] || ',' || f[2] AS request FROM parts WHERE {_POS_OK}),
answered AS (
  SELECT v.*, CASE WHEN r.elapsed_ms < {{limit}} THEN {_PROVINCE.replace('status', 'r.status').replace('body', 'r.body')} END AS location
  FROM valid v LEFT JOIN geo_replies r ON v.request = r.request
)"""

#: Each valid record as ``answered``, with its province under the client's timeout.
POSITION_ANSWERS = _ENRICHED.format(limit=CLIENT_TIMEOUT_MS)

POSITION_PROVINCE_BLOCKING_SQL = POSITION_ANSWERS + """
SELECT line_id, user_id, lat, lng, location,
       'ActivityBean( userId = ' || user_id || ', location = ' || coalesce(location, 'null') || ')' AS text
FROM answered
"""


def position_province_concurrent(spark: SparkSession, base: str) -> DataFrame:
    """Each valid record with its province under a 1 s deadline (missed: null), asked for by up to 10 requests at once per task."""
    ship_package(spark)
    asked = with_reply(_valid_with_request(spark, base), "request", replies(spark, base))
    # recorded times decide what is late; a busy machine must not
    enriched = http_enrich(asked, "request", recorded_service(DEADLINE_MS), capacity=10, deadline_ms=60_000, on_timeout="null")
    return enriched.select("line_id", "user_id", "lat", "lng", "location")


POSITION_PROVINCE_CONCURRENT_SQL = _ENRICHED.format(limit=DEADLINE_MS + 1) + """
SELECT line_id, user_id, lat, lng, location FROM answered
"""


def province_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Valid records per arrival day and province (failures under null).

    Records are first counted per ``(request, day)``, so the join with the
    replies moves one row per distinct request and day instead of one per
    record.
    """
    valid = _valid_with_request(spark, base, ("line_id", "arrival_ts", "value"))
    per_request = valid.groupBy("request", utc_day("arrival_ts").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    enriched = replay_replies(per_request, "request", replies(spark, base), timeout_ms=CLIENT_TIMEOUT_MS)
    return enriched.groupBy("day", "location").agg(F.sum("n").alias("records"))


PROVINCE_DAILY_COUNTS_SQL = POSITION_ANSWERS + """
SELECT CAST(arrival_ts AS DATE) AS day, location, count(*) AS records FROM answered GROUP BY ALL
"""
