"""Parsers of the five line layouts."""

from __future__ import annotations

from streamkit.operators.parse import parse_activities, parse_numbers, parse_pairs, parse_positions, parse_timed


def test_timed_lines_accept_and_reject(spark):
    lines = ["1000,a,1", "1000,a,+1", "1000,a,1,extra", "1000,a", "1000,a,x", "1000,a,1.0", "1000,a, 1",
             "1000,a,2147483648", "x1,a,1", "", "1000,,5", "1000,a,5,,", "-1,a,8"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id long, value string")
    got = {r["value"]: (r["ok"], r["reason"], r["key"], r["n"], r["epoch_ms"]) for r in parse_timed(df).collect()}
    assert got["1000,a,1"] == (True, None, "a", 1, 1000)
    assert got["1000,a,+1"] == (True, None, "a", 1, 1000)
    assert got["1000,a,1,extra"][0] is True
    assert got["1000,a"][:2] == (False, "fields")
    assert got["1000,a,x"][:2] == (False, "value")
    assert got["1000,a,1.0"][:2] == (False, "value")
    assert got["1000,a, 1"][:2] == (False, "value")
    assert got["1000,a,2147483648"][:2] == (False, "value")
    assert got["x1,a,1"][:2] == (False, "time")
    assert got[""][:2] == (False, "fields")
    assert got["1000,,5"] == (True, None, "", 5, 1000)
    assert got["1000,a,5,,"] == (True, None, "a", 5, 1000)
    assert got["-1,a,8"] == (True, None, "a", 8, -1)


def test_pair_lines(spark):
    lines = ["spark 1", "k\t3", "k  3", "k +3", "k 3.5", " k 3", "K 3 extra", "k"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id long, value string")
    got = {r["value"]: (r["ok"], r["reason"], r["key"], r["n"]) for r in parse_pairs(df).collect()}
    assert got["spark 1"] == (True, None, "spark", 1)
    assert got["k\t3"] == (False, "fields", None, None)
    assert got["k  3"] == (False, "value", None, None)
    assert got["k +3"] == (True, None, "k", 3)
    assert got["k 3.5"][0] is False
    assert got[" k 3"] == (False, "value", None, None)
    assert got["K 3 extra"] == (True, None, "K", 3)
    assert got["k"] == (False, "fields", None, None)


def test_number_lines(spark):
    lines = ["7", "+7", "-7", "", " 7", "7.5", "abc", "7 7", "2147483648"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id long, value string")
    got = {r["value"]: (r["ok"], r["n"]) for r in parse_numbers(df).collect()}
    assert got["7"] == (True, 7) and got["+7"] == (True, 7) and got["-7"] == (True, -7)
    assert all(got[v] == (False, None) for v in ["", " 7", "7.5", "abc", "7 7", "2147483648"])


def test_position_lines(spark):
    lines = ["u1,39.9,116.4", "u1,91.5,116", "u1,abc,1", "u1,,1", "u1,39.9;116.4", "", "u1,39.9,116.4,x"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id long, value string")
    got = {r["value"]: (r["ok"], r["user_id"], r["lat"], r["lng"], r["lat_text"], r["lng_text"]) for r in parse_positions(df).collect()}
    assert got["u1,39.9,116.4"] == (True, "u1", 39.9, 116.4, "39.9", "116.4")
    assert got["u1,91.5,116"][0] is True
    assert got["u1,39.9,116.4,x"][0] is True
    for bad in ["u1,abc,1", "u1,,1", "u1,39.9;116.4", ""]:
        assert got[bad] == (False, None, None, None, None, None)


def test_activity_values(spark):
    # Made-up message values, one with bytes that are not UTF-8.
    values = [b"u1,A001,09:00", b"u1,,09:00", b"u1,A001", b"", b"u1,A001,09:00,x", b"u1,\xff,09:00"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value binary")
    got = {r["offset"]: (r["ok"], r["user_id"], r["act_id"], r["act_time"]) for r in parse_activities(df).collect()}
    assert got[0] == (True, "u1", "A001", "09:00")
    assert got[1] == (True, "u1", "", "09:00")
    assert got[2] == (False, None, None, None)
    assert got[3] == (False, None, None, None)
    assert got[4] == (True, "u1", "A001", "09:00")
    assert got[5] == (False, None, None, None)
