"""Small inputs with known results: word counts, running totals, bucket totals and window edge cases."""

from __future__ import annotations

from pyspark.sql import functions as F
from streamkit.operators.aggregate import bucket_total, running_record, running_sum


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")


def test_running_reduce_on_records(spark):
    df = spark.createDataFrame(
        [(0, "spark", 1), (1, "spark", 2), (2, "hadoop", 3), (3, "hadoop", 4), (4, "spark", 5)], "line_id long, word string, n int"
    )
    got = running_record(df, ["word"], ["line_id"], "n", "counts", first_fields=["line_id"], ranges=2)
    assert [(r["word"], r["counts"]) for r in got.orderBy("line_id").collect()] == [
        ("spark", 1), ("spark", 3), ("hadoop", 3), ("hadoop", 7), ("spark", 8)
    ]


def test_total_shared_by_bucket(spark):
    df = spark.createDataFrame(
        [(0, "spark", 1), (1, "hadoop", 4), (2, "scala", 1), (3, "hadoop2.7", 4)], "line_id long, word string, bucket int"
    )
    got = bucket_total(df.withColumn("pos", F.lit(0)), "word", ["line_id", "pos"], 4, ranges=2)
    assert [(r["label"], r["total"]) for r in got.orderBy("line_id").collect()] == [
        ("spark", 1), ("hadoop", 1), ("spark", 2), ("hadoop", 2)
    ]


def test_byte_sum_bucket(spark):
    from streamkit.operators.aggregate import bucket_of_bytes

    df = spark.createDataFrame([("a",), ("aß",), ("",), ("你",)], "w string")
    got = [r["b"] for r in df.select(bucket_of_bytes("w", 4).alias("b")).collect()]
    assert got == [97 % 4, (97 + 0xC3 + 0x9F) % 4, 0, (0xE4 + 0xBD + 0xA0) % 4]


def test_buckets_are_found_for_a_column_of_words_at_once(spark):
    from streamkit.operators.aggregate import bucket_of_bytes

    df = spark.createDataFrame([(None,), ("",), ("añ",)] * 3, "w string").coalesce(1)
    found = df.select(bucket_of_bytes("w", 1000).alias("b"))
    assert [r["b"] for r in found.collect()] == [None, 0, 97 + 0xC3 + 0xB1] * 3
    assert "ArrowEvalPython" in found._jdf.queryExecution().toString()


def _ms(ts):
    return int(ts.timestamp() * 1000)


def test_running_sum_is_64_bit(spark):
    df = spark.createDataFrame([(0, "k", 2_000_000_000), (1, "k", 2_000_000_000)], "line_id long, key string, n int")
    got = running_sum(df, ["key"], ["line_id"], "n", "total", ranges=1)
    assert [r["total"] for r in got.orderBy("line_id").collect()] == [2_000_000_000, 4_000_000_000]
