"""The sieve keeps every partner and drops nearly all other rows."""

from __future__ import annotations

from streamkit.llm.sieve import may_match


def test_partners_stay_and_others_go(spark):
    rows = spark.range(20_000).selectExpr("IF(id = 7, NULL, md5(string(id))) AS key", "id")
    keys = rows.where("id % 10 = 7").select("key")
    left = {r.id for r in may_match(rows, keys, "key").collect()}
    partners = {i for i in range(20_000) if i % 10 == 7}
    assert partners <= left and len(left - partners) < 20
    assert may_match(rows, keys, "key").columns == rows.columns
    assert may_match(rows, keys.where("false"), "key").count() == 0
    assert may_match(rows.where("false"), keys, "key").count() == 0
