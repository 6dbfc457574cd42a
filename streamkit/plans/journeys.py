"""How users move between activities: what follows what, whom an activity reaches, and where."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.operators.enrich import replay_replies, request_text
from streamkit.operators.ordered import running
from streamkit.operators.parse import parse_activities
from streamkit.plans import sqltext as q
from streamkit.plans.activity import mapping, messages, with_names
from streamkit.plans.positions import CLIENT_TIMEOUT_MS, POSITION_ANSWERS, position_records, replies, utc_day


def without_retries(msgs: DataFrame) -> DataFrame:
    """Messages but for those that a producer sent again: equal in key and value to the one just before them."""
    before = msgs.select(
        F.col("partition").alias("_partition"), (F.col("offset") + 1).alias("_offset"), F.col("key").alias("_key"), F.col("value").alias("_value")
    )
    again = "partition = _partition AND offset = _offset AND key <=> _key AND value <=> _value"
    return msgs.join(before, F.expr(again), "left_anti")


def activity_next_steps(spark: SparkSession, base: str) -> DataFrame:
    """How often, and for how many users, one activity came straight after another.

    A user's message before each one is the greatest of the earlier ones, a
    running maximum, so a very busy user is spread over many tasks.
    """
    kept = parse_activities(without_retries(messages(spark, base))).filter("ok")
    sent = with_names(kept, mapping(spark, base)).select("user_id", "act_name", F.unix_micros("timestamp").alias("at"), "partition", "offset")
    order = ["at", "partition", "offset"]
    steps = running(sent, ["user_id"], order, [("before", "max", F.struct(*order, "act_name"))], exclusive=True)
    per_user = (
        steps.filter("before IS NOT NULL")
        .groupBy(F.col("before.act_name").alias("from_name"), F.col("act_name").alias("to_name"), "user_id")
        .agg(F.count("*").alias("n"))
    )
    return per_user.groupBy("from_name", "to_name").agg(F.sum("n").alias("steps"), F.count("*").alias("users"))


def activity_daily_reach(spark: SparkSession, base: str) -> DataFrame:
    """Per day and activity name, the users reached and those reached for the first time."""
    named = with_names(parse_activities(messages(spark, base)).filter("ok"), mapping(spark, base))
    days = named.groupBy("act_name", "user_id").agg(F.collect_set(utc_day("timestamp")).alias("days"))
    seen = days.select("act_name", F.explode("days").alias("day"), F.array_min("days").alias("first"))
    return seen.groupBy("day", "act_name").agg(F.count("*").alias("users"), F.count_if(F.col("day") == F.col("first")).alias("new_users"))


def activity_province_daily(spark: SparkSession, base: str) -> DataFrame:
    """Messages per day, activity name and the province where their user was last seen.

    Positions and messages are put in one order of time per user, where the
    newest position so far is a running maximum.  Messages are counted per
    position before names and provinces are looked up.
    """
    valid = position_records(spark, base, ("line_id", "arrival_ts", "value")).filter("ok")
    seen = valid.select(
        "user_id", F.unix_micros("arrival_ts").alias("at"), F.lit(0).alias("part"), F.col("line_id").alias("number"),
        F.struct("line_id", request_text("lng_text", "lat_text").alias("request")).alias("position"),
    )
    sent = parse_activities(messages(spark, base)).filter("ok").select(
        "user_id", F.unix_micros("timestamp").alias("at"), (F.col("partition") + 1).alias("part"), F.col("offset").alias("number"),
        "act_id", utc_day("timestamp").alias("day"),
    )
    both = seen.unionByName(sent, allowMissingColumns=True)
    placed = running(both, ["user_id"], ["at", "part", "number"], [("last", "max", "position")]).filter("day IS NOT NULL")
    counts = placed.groupBy("day", "act_id", F.col("last.request").alias("request")).agg(F.count("*").alias("n"))
    located = replay_replies(with_names(counts, mapping(spark, base)), "request", replies(spark, base), timeout_ms=CLIENT_TIMEOUT_MS, location="province")
    return located.groupBy("day", "act_name", "province").agg(F.sum("n").alias("messages"))


# --- reference SQL (DuckDB) -------------------------------------------------------------

_NAMED = f"""
fields AS (SELECT "partition", "offset", "timestamp" AS ts, {q.split('txt', ',')} AS f
           FROM (SELECT *, try(decode(value)) AS txt FROM {{messages}}) WHERE txt IS NOT NULL),
names AS (SELECT id, name FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM activity_mapping) WHERE rn = 1),
named AS (SELECT f.*, f[1] AS user_id, name AS act_name FROM fields f LEFT JOIN names ON f[2] = id WHERE len(f) >= 3)"""

ACTIVITY_NEXT_STEPS_SQL = f"""
WITH sent AS (
  SELECT * FROM activity_messages m WHERE NOT EXISTS (
    SELECT 1 FROM activity_messages b WHERE b."partition" = m."partition" AND b."offset" = m."offset" - 1
    AND b.key IS NOT DISTINCT FROM m.key AND b.value = m.value)
), {_NAMED.format(messages='sent')},
steps AS (SELECT user_id, act_name, lag(act_name) OVER w AS from_name, row_number() OVER w AS place FROM named
          WINDOW w AS (PARTITION BY user_id ORDER BY ts, "partition", "offset"))
SELECT from_name, act_name AS to_name, count(*) AS steps, count(DISTINCT user_id) AS users
FROM steps WHERE place > 1 GROUP BY ALL
"""

ACTIVITY_DAILY_REACH_SQL = f"""
WITH {_NAMED.format(messages='activity_messages')},
days AS (SELECT DISTINCT CAST(ts AS DATE) AS day, act_name, user_id FROM named)
SELECT day, act_name, count(*) AS users, count(*) FILTER (WHERE day = first) AS new_users
FROM (SELECT *, min(day) OVER (PARTITION BY act_name, user_id) AS first FROM days) GROUP BY ALL
"""

ACTIVITY_PROVINCE_DAILY_SQL = f"""
{POSITION_ANSWERS}, {_NAMED.format(messages='activity_messages')},
last AS (SELECT "partition", "offset", max(line_id) AS line_id
         FROM named n JOIN answered a ON n.user_id = a.user_id AND a.arrival_ts <= n.ts GROUP BY ALL)
SELECT CAST(ts AS DATE) AS day, act_name, location AS province, count(*) AS messages
FROM named LEFT JOIN last USING ("partition", "offset") LEFT JOIN answered USING (line_id) GROUP BY ALL
"""
