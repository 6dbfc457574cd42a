"""Range-split running aggregates and sessions against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamkit.operators import ordered
from streamkit.operators.ordered import reduce_running, row_numbers, running

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

records = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "b", "c"]), st.integers(-5, 5), st.integers(0, 10_000)),
    min_size=0,
    max_size=60,
)


def _frame(spark, recs):
    data = [(i, k, v, t) for i, (k, v, t) in enumerate(recs)]
    return spark.createDataFrame(data, "id long, k string, v long, t long")


def _expected_running(recs, exclusive=False):
    out, sums, counts, maxes, firsts = {}, defaultdict(int), defaultdict(int), {}, {}
    for i, (k, v, t) in enumerate(recs):
        if exclusive:
            out[i] = (sums[k], counts[k], maxes.get(k))
        firsts.setdefault(k, v)
        sums[k] += v
        counts[k] += 1
        maxes[k] = max(maxes.get(k, t), t)
        if not exclusive:
            out[i] = (sums[k], counts[k], maxes[k], firsts[k])
    return out


@SETTINGS
@given(recs=records, ranges=st.integers(1, 7))
def test_running_matches_sequential_fold(spark, recs, ranges):
    df = _frame(spark, recs)
    got = running(df, ["k"], ["id"], [("s", "sum", "v"), ("c", "count", "v"), ("m", "max", "t"), ("f", "first", "v")], ranges=ranges)
    result = {r["id"]: (r["s"], r["c"], r["m"], r["f"]) for r in got.collect()}
    assert result == _expected_running(recs)


@SETTINGS
@given(recs=records, ranges=st.integers(1, 7))
def test_exclusive_running_sees_only_earlier_rows(spark, recs, ranges):
    df = _frame(spark, recs)
    got = running(df, ["k"], ["id"], [("s", "sum", "v"), ("c", "count", "v"), ("m", "max", "t")], exclusive=True, ranges=ranges)
    assert {r["id"]: (r["s"], r["c"], r["m"]) for r in got.collect()} == _expected_running(recs, exclusive=True)


def test_global_row_numbers_without_keys(spark):
    df = spark.range(0, 500).selectExpr("id * 7 % 1000 AS id")
    got = sorted((r["id"], r["n"]) for r in row_numbers(df, [], ["id"], "n", ranges=9).collect())
    assert [n for _, n in got] == list(range(1, 501))


def _expected_session_totals(recs, gap):
    by_key = defaultdict(list)
    for i, (k, v, t) in enumerate(recs):
        by_key[k].append((t, i, v))
    out = []
    for k, items in by_key.items():
        items.sort()
        cur = None
        for t, _, v in items:
            if cur is None or t - cur[2] > gap:
                if cur:
                    out.append(tuple(cur))
                cur = [k, t, t, v, 1]
            else:
                cur[2], cur[3], cur[4] = t, cur[3] + v, cur[4] + 1
        out.append(tuple(cur))
    return sorted(out)


@SETTINGS
@given(recs=records, ranges=st.integers(1, 9), gap=st.sampled_from([0, 5, 500, 5000]))
def test_session_totals_match_gap_rule(spark, recs, ranges, gap):
    from streamkit.operators.ordered import session_totals

    df = _frame(spark, recs)
    got = session_totals(df, ["k"], "t", gap, "v", ["id"], ranges=ranges)
    result = sorted(tuple(r) for r in got.select("k", "first_time", "last_time", "total", "records").collect())
    assert result == _expected_session_totals(recs, gap)


def test_totals_go_on_from_earlier_rows(spark):
    rows = spark.createDataFrame([("a", i, i) for i in range(10)] + [("b", 3, 7)], "k string, id long, v long")
    before = spark.createDataFrame([("a", 100, -5, "first")], "k string, total long, low long, label string")
    aggs = [("total", "sum", "v"), ("low", "min", "v"), ("label", "first", "k")]
    got = running(rows, ["k"], ["id"], aggs, ranges=3, before=before)
    found = {(r.k, r.id): (r.total, r.low, r.label) for r in got.collect()}
    assert found == {("a", i): (100 + i * (i + 1) // 2, -5, "first") for i in range(10)} | {("b", 3): (7, 7, "b")}


def test_copies_of_a_row_count_once(spark):
    rows = spark.createDataFrame([("a", i) for i in range(400)] * 2, "k string, id long")
    got = running(rows, ["k"], ["id"], [("n", "count", "id")], ranges=8, distinct_by=["id"])
    assert sorted((r.id, r.n) for r in got.collect()) == [(i, i + 1) for i in range(400)]


def test_cut_points_that_differ_when_computed_again_change_no_total(spark, monkeypatch):
    """Cut points are approximate: another order of merging can give others for the same rows."""
    asked = []

    def moving(df, order_col, ranges, accuracy=10000):
        asked.append(len(asked))
        return [100 + 37 * len(asked), 300 + 37 * len(asked)]

    monkeypatch.setattr(ordered, "range_bounds", moving)
    df = spark.range(500).selectExpr("id", "id % 3 AS k")
    got = running(df, ["k"], ["id"], [("c", "count", "id"), ("s", "sum", "id")], ranges=3).collect()
    assert {r["id"]: (r["c"], r["s"]) for r in got} == {i: (i // 3 + 1, sum(range(i % 3, i + 1, 3))) for i in range(500)}


@pytest.mark.parametrize("keys", [["k"], []])
def test_a_function_that_minds_the_order_reduces_as_in_sequence(spark, keys):
    recs = [(i, "hot" if i % 9 else f"k{i % 4}", chr(97 + i % 26)) for i in range(400)]
    df = spark.createDataFrame(recs + recs[50:60], "id long, k string, letter string").repartition(5)
    got = reduce_running(df, keys, ["id"], "letter", lambda a, b: (a + b)[-7:], "last", ranges=6, distinct_by=["id"])
    assert got.columns == ["id", "k", "letter", "last"]
    expected, so_far = set(), defaultdict(str)
    for i, k, letter in recs:
        group = k if keys else ""
        so_far[group] = (so_far[group] + letter)[-7:]
        expected.add((i, k, letter, so_far[group]))
    found = [tuple(r) for r in got.collect()]
    assert len(found) == 400 and set(found) == expected
    assert reduce_running(df.where("false"), keys, ["id"], "letter", max, "last").count() == 0


def test_larger_inputs_get_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordered, "RANGE_ROWS", 50)
    df = spark.range(1000).selectExpr("id", "'hot' AS k")
    bounds = ordered.source_bounds(df, "id")
    assert len(bounds) == 19
    assert ordered._partitioned(df, ["k"], "id", bounds, None).rdd.getNumPartitions() == 20


def test_copies_are_dropped_in_the_sort(spark):
    df = spark.createDataFrame([("a", i) for i in range(40)] * 2, "k string, id long")
    rows = ordered._partitioned(df, ["k"], "id", [10, 20], ["id"])
    assert sorted(r["id"] for r in rows.collect()) == list(range(40))
    assert "Aggregate" not in rows._jdf.queryExecution().toString()


def test_running_totals_keep_the_partitions_of_their_ranges(spark):
    df = spark.createDataFrame([("a", i) for i in range(400)] * 2, "k string, id long")
    got = running(df, ["k"], ["id"], [("n", "count", "id")], ranges=20, distinct_by=["id"])
    assert got.rdd.getNumPartitions() == 20


@pytest.mark.parametrize("keys", [["k"], []])
def test_a_function_of_columns_reduces_as_in_sequence(spark, keys):
    """Also where a key's rows lie in several Arrow batches."""
    def joined(a, b):  # affine maps modulo a prime: associative, and the order matters
        return {"by": a["by"] * b["by"] % 1009, "plus": (a["plus"] * b["by"] + b["plus"]) % 1009}

    recs = [(i, "hot" if i % 9 else f"k{i % 4}") for i in range(400)]
    df = spark.createDataFrame(recs, "id long, k string").repartition(5)
    value = F.struct((F.col("id") % 7 + 2).alias("by"), F.col("id").alias("plus"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 13)
    try:
        found = reduce_running(df, keys, ["id"], value, joined, "map", ranges=6, columns=True).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    so_far, expected = {}, {}
    for i, k in recs:
        now, group = {"by": i % 7 + 2, "plus": i}, k if keys else ""
        so_far[group] = joined(so_far[group], now) if group in so_far else now
        expected[i] = tuple(so_far[group].values())
    assert {r["id"]: tuple(r["map"]) for r in found} == expected
