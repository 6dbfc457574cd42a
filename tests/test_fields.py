"""Line splitting, number checks and decoding rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamkit.functions.fields import is_decimal, is_int32, is_int64, split_fields, utf8_text
from streamkit.functions.render import ACTIVITY, LOCATION, PAIR, WORD_RECORD, render


@pytest.mark.parametrize(
    "line, tokens",
    [
        ("a,b,,", ["a", "b"]),
        (",a", ["", "a"]),
        ("a,,b", ["a", "", "b"]),
        ("", [""]),
        (",,", []),
        ("a", ["a"]),
        ("a, b", ["a", " b"]),
    ],
)
def test_split_drops_only_trailing_empty_fields(spark, line, tokens):
    got = spark.createDataFrame([(line,)], "v string").select(split_fields("v", ",").alias("t")).first()["t"]
    assert got == tokens


def test_split_on_space_keeps_tabs_and_commas(spark):
    df = spark.createDataFrame([("a\tb c,d  ",), ("   ",)], "v string")
    got = [r["t"] for r in df.select(split_fields("v", " ").alias("t")).collect()]
    assert got == [["a\tb", "c,d"], []]


@pytest.mark.parametrize(
    "text, ok32",
    [("1", True), ("+1", True), ("-7", True), ("2147483647", True), ("-2147483648", True),
     ("2147483648", False), (" 1", False), ("1 ", False), ("1.0", False), ("x12", False), ("", False),
     ("1\n", False), ("７", False)],
)
def test_int32_rule(spark, text, ok32):
    got = spark.createDataFrame([(text,)], "v string").select(is_int32(F.col("v")).alias("ok")).first()["ok"]
    assert bool(got) is ok32


def test_int64_rule(spark):
    df = spark.createDataFrame([("9223372036854775807",), ("9223372036854775808",), ("+12",)], "v string")
    assert [r["ok"] for r in df.select(is_int64(F.col("v")).alias("ok")).collect()] == [True, False, True]


def test_decimal_rule(spark):
    values = ["39.9", "116", "-0.5", "+1.25", "abc", "", "1.", ".5", "1e5", "91.000001"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [bool(r["ok"]) for r in df.select(is_decimal(F.col("v")).alias("ok")).collect()]
    assert got == [True, True, True, True, False, False, False, False, False, True]


def test_utf8_text_rejects_invalid_bytes(spark):
    # Made-up byte strings: valid ASCII, valid CJK, and a cut two-byte sequence.
    df = spark.createDataFrame([(b"abc",), ("你好".encode(),), (b"\xc3(",)], "b binary")
    assert [r["t"] for r in df.select(utf8_text("b").alias("t")).collect()] == ["abc", "你好", None]


def test_render_templates_write_null(spark):
    df = spark.createDataFrame([("u1", None, "09:00", "spark", 3)], "u string, n string, t string, w string, c long")
    row = df.select(
        render(ACTIVITY, "u", "n", "t").alias("a"),
        render(LOCATION, "u", "n").alias("l"),
        render(PAIR, "w", "c").alias("p"),
        render(WORD_RECORD, "w", "c").alias("b"),
    ).first()
    assert row["a"] == "ActivityBean( userId = u1, actName = null, actTime = 09:00 )"
    assert row["l"] == "ActivityBean( userId = u1, location = null)"
    assert row["p"] == "(spark,3)"
    assert row["b"] == "B( spark, 3 )"


@pytest.mark.parametrize(
    "line, n_fields",
    [("a,b,c", 3), ("a,b,", 2), (",,", 0), ("", 1), (",a", 2), ("a,,b,,", 3), ("x", 1), (",,a", 3)],
)
def test_field_count_and_fields_follow_java_split(spark, line, n_fields):
    from streamkit.functions.fields import has_fields, nth_field

    df = spark.createDataFrame([(line,)], "v string")
    checks = df.select(
        *[has_fields("v", ",", n).alias(f"h{n}") for n in range(0, 5)],
        *[nth_field("v", ",", i).alias(f"f{i}") for i in range(3)],
    ).first()
    assert [checks[f"h{n}"] for n in range(0, 5)] == [n <= n_fields for n in range(0, 5)]
    expected = split_java(line)
    for i in range(min(3, len(expected))):
        assert checks[f"f{i}"] == expected[i]


def split_java(line: str) -> list[str]:
    """Plain-Python statement of the split rule used above."""
    if line == "":
        return [""]
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts
