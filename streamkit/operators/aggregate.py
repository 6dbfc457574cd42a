"""Grouped sums and running (per-record) aggregates.

Grouped sums use Spark's partial and final hash aggregate.  Running
aggregates emit one row per input row, in an explicit order (rows have no
order after a shuffle, so callers name the arrival-order columns); they are
built on :func:`streamkit.operators.ordered.running` so a hot key is spread
over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.operators.ordered import running


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grouped_sum(df: DataFrame, keys: Sequence[str], value: str | Column, total: str = "total", count: str | None = None) -> DataFrame:
    """One row per key with the 64-bit sum of ``value`` (and a row count)."""
    aggs = [F.sum(_c(value).cast("bigint")).alias(total)]
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    return df.groupBy(*keys).agg(*aggs)


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str | Column, total: str = "total", **kw) -> DataFrame:
    """Running 64-bit sum of ``value`` per key, current row included."""
    return running(df, keys, order, [(total, "sum", _c(value).cast("bigint"))], **kw)


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], count: str = "count", **kw) -> DataFrame:
    """Running number of rows per key, current row included."""
    return running(df, keys, order, [(count, "count", F.lit(1))], **kw)


def running_record(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, total: str, first_fields: Sequence[str] = (), **kw
) -> DataFrame:
    """Fold records of a key: ``value`` accumulates and the first record of
    the key supplies ``first_fields`` (the reduce-over-records pattern)."""
    aggs = [(total, "sum", F.col(value).cast("bigint"))]
    aggs += [(f"first_{f}", "first", F.col(f)) for f in first_fields]
    return running(df, keys, order, aggs, **kw)


def bucket_of_bytes(word: str | Column, buckets: int) -> Column:
    """Bucket of a word: the sum of its UTF-8 byte values modulo ``buckets``, for a whole Arrow column of words at once."""

    def bucket(words: pa.Array) -> pa.Array:
        if not len(words):
            return pa.array([], pa.int32())
        _, ends, data = words.cast(pa.large_string()).buffers()
        at = np.frombuffer(ends, np.int64)[words.offset : words.offset + len(words) + 1]
        sums = np.zeros(at[-1] + 1, np.int64)  # of all bytes before each
        if at[-1]:
            np.cumsum(np.frombuffer(data, np.uint8)[: at[-1]], out=sums[1:])
        return pa.array((sums[at[1:]] - sums[at[:-1]]) % buckets, pa.int32(), mask=words.is_null().to_numpy(zero_copy_only=False))

    return F.arrow_udf(bucket, "int")(_c(word))


def bucket_total(
    df: DataFrame, word: str, order: Sequence[str], buckets: int, bucket: str = "bucket", label: str = "label", total: str = "total", **kw
) -> DataFrame:
    """Running token count shared by all words of a bucket, labelled with the
    bucket's first word in ``order``.

    This reproduces a total kept in a worker's plain field: every key placed
    on that worker adds to it.  A caller may pass its own bucket column by
    naming an existing ``bucket`` column.
    """
    staged = df if bucket in df.columns else df.withColumn(bucket, bucket_of_bytes(word, buckets))
    return running(staged, [bucket], order, [(label, "first", F.col(word)), (total, "count", F.lit(1))], **kw)


def running_reduce(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    reduce: Callable[[Any, Any], Any],
    result: str,
    result_type: str,
    output: Sequence[str],
) -> DataFrame:
    """Fold ``value`` per key with a user function, one output row per record.

    The first record of a key seeds the result; each later record is folded
    in with ``reduce(acc, value)``.  Works on batch DataFrames
    (``applyInPandas``) and on streams (per-key state carried between
    micro-batches).  An arbitrary function is sequential within a key, so a
    key's rows are processed together: for sums, counts and extremes prefer
    :func:`running_sum` and :func:`streamkit.operators.ordered.running`,
    which stay parallel on hot keys.
    """
    from pyspark.sql import types as T

    from streamkit.streaming.state import stateful_map

    out_cols = list(output)
    fields = [df.schema[c] for c in out_cols] + [T.StructField(result, T._parse_datatype_string(result_type))]
    schema = T.StructType(fields)

    def step(key: tuple, rows: pd.DataFrame, state: tuple | None):
        acc = state[0] if state else None
        started = state is not None
        folded = []
        for v in rows[value].tolist():
            acc = v if not started else reduce(acc, v)
            started = True
            folded.append(acc)
        res = pd.DataFrame({c: rows[c].to_numpy() for c in out_cols})
        res[result] = folded
        return res, (acc,)

    return stateful_map(df, keys, order, step, schema, f"acc {result_type}")
