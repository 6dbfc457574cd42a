"""Order-dependent aggregates that stay parallel when one key is huge.

A running total over ``Window.partitionBy(key).orderBy(order)`` sends every
row of a key to one task.  When one key holds a third of the data that task
is the whole job.  The operators here cut the order column into ranges whose
boundaries come from ``percentile_approx`` (a bounded list of numbers), so
each ``(key, range)`` pair is its own window partition.  A small table of
per-range totals then gives, through a prefix over ranges, what all earlier
ranges contribute, and a join adds it back.  The big data is shuffled once,
by ``(key, range)``; only the per-range table (at most keys x ranges rows)
moves again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import repeat
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamkit.session import ship_package, work_dir

RANGE = "_range"
#: Rows that a task should sort at most; larger inputs are cut into more ranges and partitions.
RANGE_ROWS = 250_000
_KINDS = ("sum", "count", "max", "min", "first")


def _shuffle_partitions(df: DataFrame) -> int:
    n = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(n))
    except ValueError:
        return 200


def default_ranges(df: DataFrame) -> int:
    """One order range per shuffle partition (the cluster's parallelism), and more where a range would pass ``RANGE_ROWS``."""
    return max(_shuffle_partitions(df), -(-df.count() // RANGE_ROWS))


def range_bounds(df: DataFrame, order_col: str, ranges: int, accuracy: int = 10000) -> list:
    """Approximate quantiles of ``order_col`` that cut it into ``ranges`` parts.

    Runs one aggregation with map-side partial sketches; only ``ranges - 1``
    numbers reach the driver.
    """
    if ranges <= 1:
        return []
    qs = [i / ranges for i in range(1, ranges)]
    row = df.select(F.percentile_approx(F.col(order_col), qs, accuracy).alias("q")).first()
    values = row["q"] if row is not None else None
    if not values:
        return []
    return sorted({v for v in values if v is not None})


def range_of(c: Column, bounds: Sequence, lo: int = 0, hi: int | None = None) -> Column:
    """Number of ``bounds`` that are <= ``c``, as a balanced CASE tree.

    The tree has depth log2(len(bounds)), so each row does a handful of
    comparisons inside generated code.
    """
    if hi is None:
        hi = len(bounds)
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(c < F.lit(bounds[mid]), range_of(c, bounds, lo, mid)).otherwise(range_of(c, bounds, mid + 1, hi))


def source_bounds(source: DataFrame, order: Column | str, ranges: int | None = None) -> list:
    """Cut points taken from a cheap source of the order values.

    Cut points only decide how rows are spread over tasks, never the result,
    so they can come from the raw table's order column (one narrow scan)
    instead of the parsed and de-duplicated rows the operator works on.
    """
    col = F.col(order) if isinstance(order, str) else order
    return range_bounds(source.select(col.alias("_order")), "_order", ranges or default_ranges(source))


def with_ranges(df: DataFrame, order_col: str, ranges: int | None = None, bounds: Sequence | None = None) -> DataFrame:
    """Add the order-range column ``_range``."""
    if bounds is None:
        bounds = range_bounds(df, order_col, ranges or default_ranges(df))
    return df.withColumn(RANGE, range_of(F.col(order_col), bounds))


def _local(kind: str, c: Column) -> Column:
    if kind == "sum":
        return F.sum(c)
    if kind == "count":
        return F.count(c)
    if kind == "max":
        return F.max(c)
    if kind == "min":
        return F.min(c)
    if kind == "first":
        return F.first(c, ignorenulls=True)
    raise ValueError(f"unknown running aggregate {kind!r}; use one of {_KINDS}")


def _carry(kind: str, c: Column) -> Column:
    """How per-range totals of earlier ranges combine."""
    if kind in ("sum", "count"):
        return F.sum(c)
    if kind == "max":
        return F.max(c)
    if kind == "min":
        return F.min(c)
    return F.first(c, ignorenulls=True)


def combine(kind: str, local: Column, carried: Column) -> Column:
    """A running aggregate of kind ``kind`` from its value over earlier rows and that over later ones."""
    if kind in ("sum", "count"):
        return F.coalesce(carried, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "max":
        return F.greatest(carried, local)
    if kind == "min":
        return F.least(carried, local)
    return F.coalesce(carried, local)


def _spread(df: DataFrame, bounds: Sequence, *columns: str) -> DataFrame:
    """Rows shuffled by ``columns`` into as many partitions as there are ranges, so that tasks don't grow with the input."""
    return df.repartition(max(_shuffle_partitions(df), len(bounds) + 1), *columns) if columns else df


def _partitioned(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bounds: Sequence,
    distinct_by: Sequence[str] | None,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Rows with their order range, shuffled by ``(keys, range)``.

    With ``distinct_by``, rows that share those columns are copies of one
    record.  Copies always land in the same ``(keys, range)`` partition, next
    to each other in the order of ``order_col`` and ``ties``.  So they are dropped there, in the sort that
    the callers need anyway, and no task holds a table of its rows for that.
    """
    ranged = _spread(with_ranges(df, order_col, bounds=bounds), bounds, *keys, RANGE)
    if not distinct_by:
        return ranged
    order = dict.fromkeys([order_col, *ties, *distinct_by])
    in_order = Window.partitionBy(*keys, RANGE).orderBy(*order)
    record = F.struct(*distinct_by)
    return ranged.withColumn("_copy", F.lag(record).over(in_order).eqNullSafe(record)).where("NOT _copy").drop("_copy")


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Sequence[tuple[str, str, Column | str]],
    *,
    exclusive: bool = False,
    ranges: int | None = None,
    bounds: Sequence | None = None,
    distinct_by: Sequence[str] | None = None,
    before: DataFrame | None = None,
) -> DataFrame:
    """Running aggregates per key in ``order``, one output row per input row.

    ``aggs`` holds ``(name, kind, column)`` with kind in sum, count, max, min
    or first.  ``exclusive`` leaves the current row out (rows strictly
    before).  ``order`` must be unique within a key and its first column must
    be orderable numerically; ``keys`` must not be null.  Sums and counts of
    no rows are 0; max, min and first of no rows are null.  With
    ``distinct_by``, rows sharing those columns count once (they must be
    exact copies); the rows are then kept in the shared checkpoint folder, so
    that they move once for both their order and their totals: pass no columns
    that the result doesn't need.
    ``before`` holds the aggregates over still earlier rows: one row per key,
    with the names of ``aggs`` as columns.
    """
    keys = list(keys)
    order = list(order)
    if bounds is None:  # once: approximate cut points may differ when computed again, and rows and totals must agree
        bounds = range_bounds(df, order[0], ranges or default_ranges(df))
    ranged = _partitioned(df, keys, order[0], bounds, distinct_by, order[1:])
    end = -1 if exclusive else Window.currentRow
    local_w = Window.partitionBy(*keys, RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)

    def as_col(c: Column | str) -> Column:
        return F.col(c) if isinstance(c, str) else c

    local = ranged.select(
        "*", *[_local(kind, as_col(c)).over(local_w).alias(f"_local_{name}") for name, kind, c in aggs]
    )
    # Without copies to drop, per-range totals are aggregated from the rows
    # before the range shuffle: map-side partial aggregation shrinks them to
    # one row per (key, range) and task before they move.  With copies, the
    # last row of each (key, range) brings its totals.
    if distinct_by:
        work_dir(df.sparkSession)
        in_order = Window.partitionBy(*keys, RANGE).orderBy(*order)
        so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        last = F.lead(F.lit(True)).over(in_order).isNull()
        all_of = F.struct(*[_local(kind, as_col(c)).over(so_far).alias(f"_total_{name}") for name, kind, c in aggs])
        kept = local.withColumn("_totals", F.when(last, all_of)).checkpoint()
        totals = kept.where("_totals IS NOT NULL").select(*keys, RANGE, "_totals.*")
        local = _spread(kept.drop("_totals"), bounds, *keys, RANGE)
    else:
        totals = with_ranges(df, order[0], bounds=bounds).groupBy(*keys, RANGE).agg(
            *[
                (_local(kind, as_col(c)) if kind != "first" else F.min_by(as_col(c), F.struct(*order))).alias(f"_total_{name}")
                for name, kind, c in aggs
            ]
        )
    prefix_w = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carried = _spread(totals, bounds, *keys).select(
        *keys,
        RANGE,
        *[_carry(kind, F.col(f"_total_{name}")).over(prefix_w).alias(f"_carry_{name}") for name, kind, _ in aggs],
    )
    if before is not None:
        earlier = before.select(*keys, F.struct(*[name for name, _, _ in aggs]).alias("_before"))
        carried = carried.join(earlier, keys, "left").select(
            *keys,
            RANGE,
            *[combine(kind, F.col(f"_carry_{name}"), F.col(f"_before.{name}")).alias(f"_carry_{name}") for name, kind, _ in aggs],
        )
    joined = local.join(carried, on=[*keys, RANGE], how="left")
    out = joined.select(
        *[c for c in df.columns],
        *[combine(kind, F.col(f"_local_{name}"), F.col(f"_carry_{name}")).alias(name) for name, kind, _ in aggs],
    )
    return out


def _folded(merge: Callable[[Any, Any], Any], groups: Sequence[str], result: str, exclusive: bool = False) -> Callable:
    """A ``mapInArrow`` function that folds ``result`` over sorted rows, anew for each of ``groups``."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, now = None, None
        for batch in batches:
            at, out = batch.schema.get_field_index(result), []
            found = zip(*(batch[name].to_pylist() for name in groups), strict=True) if groups else repeat(())
            for key, value in zip(found, batch[result].to_pylist(), strict=bool(groups)):
                before = now if key == group else None
                group, now = key, value if key != group else merge(now, value)
                out.append(before if exclusive else now)
            yield batch.set_column(at, batch.schema.field(at), pa.array(out, batch.schema.field(at).type))

    return fold


def _fields(column: pa.StructArray) -> dict[str, np.ndarray]:
    return {field.name: values.to_numpy(zero_copy_only=False) for field, values in zip(column.type, column.flatten(), strict=True)}


def _structs(fields: dict[str, np.ndarray], kind: pa.StructType, missing: np.ndarray | None = None) -> pa.StructArray:
    mask = None if missing is None else pa.array(missing)
    return pa.StructArray.from_arrays([pa.array(fields[f.name], f.type) for f in kind], fields=list(kind), mask=mask)


def _scanned(merge: Callable[[Any, Any], Any], groups: Sequence[str], result: str, exclusive: bool = False) -> Callable:
    """As :func:`_folded`, with a ``merge`` of whole columns: after each step a row covers twice as many rows before it."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, None
        for batch in batches:
            if not len(batch):
                continue
            at, rows = batch.schema.get_field_index(result), np.arange(len(batch) + 1)
            starts = rows == 0  # the row in front is what the batch before has left
            starts[1] = held is None or group != tuple(batch[name][0].as_py() for name in groups)
            for name in groups:
                codes = batch[name].dictionary_encode(null_encoding="encode").indices.to_numpy()
                starts[2:] |= codes[1:] != codes[:-1]
            place = rows - np.maximum.accumulate(np.where(starts, rows, 0))
            now = {name: np.append(held[name] if held else values[:1], values) for name, values in _fields(batch[result]).items()}
            step = 1
            while len(later := np.flatnonzero(place >= step)):
                joined = merge({c: v[later - step] for c, v in now.items()}, {c: v[later] for c, v in now.items()})
                for name, values in now.items():
                    values[later] = joined[name]
                step *= 2
            group, held = tuple(batch[name][-1].as_py() for name in groups), {c: v[-1:] for c, v in now.items()}
            kind = batch.schema.field(at)
            if exclusive:
                out = _structs({c: v[:-1] for c, v in now.items()}, kind.type, place[1:] == 0)
            else:
                out = _structs({c: v[1:] for c, v in now.items()}, kind.type)
            yield batch.set_column(at, kind, out)

    return scan


def _joined(merge: Callable[[Any, Any], Any], before: pa.Array, now: pa.Array, columns: bool) -> pa.Array:
    """``now`` merged with what came before it, if anything did."""
    if not columns:
        pairs = zip(before.to_pylist(), now.to_pylist(), strict=True)
        return pa.array([b if a is None else merge(a, b) for a, b in pairs], now.type)
    later, out = np.flatnonzero(before.is_valid().to_numpy(zero_copy_only=False)), {c: v.copy() for c, v in _fields(now).items()}
    if len(later):
        joined = merge(_fields(before.take(pa.array(later))), {c: v[later] for c, v in out.items()})
        for name, values in out.items():
            values[later] = joined[name]
    return _structs(out, now.type)


def reduce_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column | str,
    merge: Callable[[Any, Any], Any],
    result: str,
    *,
    ranges: int | None = None,
    bounds: Sequence | None = None,
    distinct_by: Sequence[str] | None = None,
    columns: bool = False,
) -> DataFrame:
    """Running reduce per key with a user's own function, also when one key is huge.

    Adds ``result``: ``merge`` applied over ``value`` of the key's rows up to and
    including this one, in ``order``.  ``merge(earlier, later)`` must be
    associative, as rows are merged range by range: each range is folded on its
    own, the ranges' results are folded per key, and each row is merged with what
    came before its range.  It need not be commutative.  ``value`` must not be
    null; a struct reaches ``merge`` as a dict.  With ``columns``, ``merge`` takes
    and returns many pairs at once, which is far faster: dicts of numpy arrays, one
    for each field of the struct ``value``, whose fields must not be null either.
    Other arguments are those of :func:`running`; rows are kept in the shared
    checkpoint folder once.
    """
    folded = _scanned if columns else _folded
    keys, order = list(keys), list(order)
    ship_package(df.sparkSession)
    if bounds is None:
        bounds = range_bounds(df, order[0], ranges or default_ranges(df))
    rows = _partitioned(df.withColumn(result, F.col(value) if isinstance(value, str) else value), keys, order[0], bounds, distinct_by, order[1:])
    rows = rows.sortWithinPartitions(*keys, RANGE, *order)
    local = rows.mapInArrow(folded(merge, [*keys, RANGE], result), rows.schema).checkpoint()
    totals = local.groupBy(*keys, RANGE).agg(F.max_by(result, F.struct(*order)).alias(result))
    placed = (_spread(totals, bounds, *keys) if keys else totals.coalesce(1)).sortWithinPartitions(*keys, RANGE)
    before = placed.mapInArrow(folded(merge, keys, result, exclusive=True), totals.schema).withColumnRenamed(result, "_before")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = _joined(merge, batch["_before"], batch[result], columns)
            yield batch.drop_columns(["_before"]).set_column(batch.num_columns - 2, result, merged)

    joined = local.join(before, [*keys, RANGE]).select(*df.columns, result, "_before")
    return joined.mapInArrow(join, joined.drop("_before").schema)


def row_numbers(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "row_number", **kw) -> DataFrame:
    """1-based position of each row within its key in ``order`` (skew safe)."""
    return running(df, keys, order, [(name, "count", F.lit(1))], **kw)


def session_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: int,
    value: str,
    tiebreak: Sequence[str] = (),
    *,
    ranges: int | None = None,
    bounds: Sequence | None = None,
    distinct_by: Sequence[str] | None = None,
) -> DataFrame:
    """Per key and session: ``first_time, last_time, total, records``.

    A new session starts where the gap to the previous time is strictly
    more than ``gap``.  The rows are shuffled and sorted once: each
    ``(key, range)`` part cuts its rows into session fragments and sums them
    in the same pass.  The fragment table is checkpointed to the shared
    checkpoint folder, so the rows are not read again.  A fragment strictly
    inside its part is a whole session; only the first and last fragment of
    each part (at most two per part) can continue across a range border, and
    those few are merged by the same gap rule.
    """
    keys = list(keys)
    order = [time_col, *tiebreak]
    if bounds is None:
        bounds = range_bounds(df, time_col, ranges or default_ranges(df))
    ranged = _partitioned(df, keys, time_col, bounds, distinct_by, tiebreak)
    w = Window.partitionBy(*keys, RANGE).orderBy(*order)
    prev = F.lag(F.col(time_col)).over(w)
    marked = ranged.select(
        "*",
        F.when(prev.isNull() | (F.col(time_col) - prev > gap), 1).otherwise(0).alias("_break"),
        F.lead(F.lit(True)).over(w).isNull().alias("_last"),
    )
    numbered = marked.withColumn("_frag", F.sum("_break").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    frags = numbered.groupBy(*keys, RANGE, "_frag").agg(
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
        F.sum(F.col(value).cast("bigint")).alias("total"),
        F.count(F.lit(1)).alias("records"),
        F.max("_last").alias("_last"),
    )
    work_dir(df.sparkSession)
    frags = frags.checkpoint(eager=True)
    edge = (F.col("_frag") == 1) | F.col("_last")
    cols = [*keys, "first_time", "last_time", "total", "records"]
    whole = frags.filter(~edge).select(*cols)
    border = Window.partitionBy(*keys).orderBy(RANGE, "_frag")
    before = F.lag("last_time").over(border)
    edges = _spread(frags.filter(edge), bounds, *keys).withColumn(
        "_start", F.when(before.isNull() | (F.col("first_time") - before > gap), 1).otherwise(0)
    )
    edges = edges.withColumn("_session", F.sum("_start").over(border.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = edges.groupBy(*keys, "_session").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("total").alias("total"),
        F.sum("records").alias("records"),
    )
    return whole.unionByName(merged.select(*cols))
