"""Thin out a large table before a join, so that rows without a partner don't travel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.llm.stored import stored

#: Bits of a sieve, 16 MB in all, so that it can be sent to every executor whatever the tables' sizes.
BITS = 1 << 27
#: Bits in one bitmap of Spark's bitmap functions.
_BITMAP = 1 << 15


def _place(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS))


def may_match(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not among ``keys``.

    Every row with a partner stays, also when a key is null, and so do a few
    without one: each key sets the bit that it hashes to, and rows whose bit is
    not set go.  An exact join has to follow.
    """
    place = keys.select(_place(key).alias("place"))
    cut = place.select(F.expr(f"place div {_BITMAP}").alias("__map"), (F.col("place") % _BITMAP).alias("bit"))
    # moved before they are grouped: a few bytes a key are less than one bitmap a task
    maps = cut.repartition("__map").groupBy("__map").agg(F.bitmap_construct_agg("bit").alias("__bits"))
    at = rows.withColumn("__place", _place(key))
    byte = f"conv(hex(substring(__bits, int(__place % {_BITMAP} div 8) + 1, 1)), 16, 10)"
    is_set = f"__place div {_BITMAP} = __map AND shiftright(int({byte}), int(__place % 8)) & 1 = 1"
    return at.join(F.broadcast(stored(maps, "sieve")), F.expr(is_set), "left_semi").drop("__place")
