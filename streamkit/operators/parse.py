"""Parse raw lines into typed records (one ``select`` per layout).

Each parser keeps the input columns and adds ``ok`` and the typed fields;
fields are null on rows that fail.  Parsers that can fail for more than one
reason also add ``reason``, naming the first failed check.  Nothing throws on
bad input, so a caller chooses between skipping, quarantining (see
:mod:`streamkit.operators.validate`) and failing.

Layouts:

* timed line ``epoch_ms,key,value`` (comma), value 32-bit, time 64-bit;
* pair ``key n`` (single space), n 32-bit;
* number ``n``, the whole line one 32-bit integer;
* position ``user_id,lat,lng`` (comma), decimal degrees;
* activity ``user_id,act_id,act_time`` (comma), all text.

Extra trailing fields are ignored everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.functions.fields import has_fields, is_decimal, is_int32, is_int64, nth_field, time_of, utf8_text


def _line(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timed(df: DataFrame, line: str | Column = "value", time_field: bool = True) -> DataFrame:
    """Add ``ok, reason, epoch_ms, key, n, event_time`` for ``epoch_ms,key,value`` lines.

    With ``time_field=False`` field 0 is not checked (for jobs that use the
    arrival time instead); ``epoch_ms`` and ``event_time`` are then null.
    Fields are cut with ``substring_index``, which stays cheap when the
    optimizer copies the checks into a pushed-down filter.
    """
    v = _line(line)
    f0, f1, f2 = nth_field(v, ",", 0), nth_field(v, ",", 1), nth_field(v, ",", 2)
    reason = F.when(~has_fields(v, ",", 3), F.lit("fields"))
    if time_field:
        reason = reason.when(~is_int64(f0), F.lit("time"))
    reason = reason.when(~is_int32(f2), F.lit("value"))
    ok = reason.isNull()
    epoch = F.when(ok, f0.try_cast("bigint")) if time_field else F.lit(None).cast("bigint")
    return df.select(
        *df.columns,
        ok.alias("ok"),
        reason.alias("reason"),
        epoch.alias("epoch_ms"),
        F.when(ok, f1).alias("key"),
        F.when(ok, f2.try_cast("int")).alias("n"),
        time_of(epoch).alias("event_time") if time_field else F.lit(None).cast("timestamp").alias("event_time"),
    )


def parse_pairs(df: DataFrame, line: str | Column = "value") -> DataFrame:
    """Add ``ok, reason, key, n`` for ``key n`` lines split on single spaces.

    A tab is not a separator; a doubled space makes an empty field 1.
    """
    v = _line(line)
    f0, f1 = nth_field(v, " ", 0), nth_field(v, " ", 1)
    reason = F.when(~has_fields(v, " ", 2), F.lit("fields")).when(~is_int32(f1), F.lit("value"))
    ok = reason.isNull()
    return df.select(
        *df.columns,
        ok.alias("ok"),
        reason.alias("reason"),
        F.when(ok, f0).alias("key"),
        F.when(ok, f1.try_cast("int")).alias("n"),
    )


def parse_numbers(df: DataFrame, line: str | Column = "value") -> DataFrame:
    """Add ``ok, n`` for lines holding exactly one 32-bit integer."""
    v = _line(line)
    ok = is_int32(v)
    return df.select(*df.columns, ok.alias("ok"), F.when(ok, v.try_cast("int")).alias("n"))


def parse_positions(df: DataFrame, line: str | Column = "value") -> DataFrame:
    """Add ``ok, user_id, lat, lng, lat_text, lng_text`` for position lines.

    The text forms keep the coordinates exactly as written (a geocoding
    request repeats them verbatim).  No range check is made.
    """
    v = _line(line)
    user, lat_t, lng_t = nth_field(v, ",", 0), nth_field(v, ",", 1), nth_field(v, ",", 2)
    ok = F.coalesce(has_fields(v, ",", 3) & is_decimal(lat_t) & is_decimal(lng_t), F.lit(False))
    return df.select(
        *df.columns,
        ok.alias("ok"),
        F.when(ok, user).alias("user_id"),
        F.when(ok, lat_t.try_cast("double")).alias("lat"),
        F.when(ok, lng_t.try_cast("double")).alias("lng"),
        F.when(ok, lat_t).alias("lat_text"),
        F.when(ok, lng_t).alias("lng_text"),
    )


def parse_activities(df: DataFrame, data: str | Column = "value") -> DataFrame:
    """Add ``ok, text, user_id, act_id, act_time`` for binary activity values.

    ``text`` is the UTF-8 decoding (null when the bytes are not valid UTF-8).
    Fields are taken as written, untrimmed.
    """
    text = utf8_text(_line(data))
    staged = df.withColumn("text", text)
    t = F.col("text")
    ok = F.coalesce(t.isNotNull() & has_fields(t, ",", 3), F.lit(False))
    return staged.select(
        *df.columns,
        ok.alias("ok"),
        "text",
        F.when(ok, nth_field(t, ",", 0)).alias("user_id"),
        F.when(ok, nth_field(t, ",", 1)).alias("act_id"),
        F.when(ok, nth_field(t, ",", 2)).alias("act_time"),
    )
