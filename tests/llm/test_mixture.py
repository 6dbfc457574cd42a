"""Source mixing: draws against the distribution, and shares against their targets."""

from __future__ import annotations

import math

from odd_rows import odd_documents
from pyspark.sql import functions as F

from streamkit.llm.mixture import draw, mix_sources, poisson


def test_draw_inverts_the_distribution(spark):
    rows = [(r, u / 997) for r in (0.0, 0.3, 1.0, 4.5, 60.0) for u in range(997)]
    got = spark.createDataFrame(rows, "rate double, u double").select("rate", "u", poisson(F.col("rate"), F.col("u")).alias("k"))
    for r in got.collect():
        term, reached, k = math.exp(-r.rate), math.exp(-r.rate), 0
        while reached <= r.u:
            k += 1
            term *= r.rate / k
            reached += term
        assert r.k == k



def test_large_rates_keep_their_mean_and_spread(spark):
    rates = spark.createDataFrame([(r,) for r in (0.5, 499.0, 800.0, 2000.0)], "rate double")
    drawn = rates.crossJoin(spark.range(400)).select("rate", draw(F.col("rate"), "id", seed=5).alias("k"))
    for r in drawn.groupBy("rate").agg(F.avg("k").alias("mean"), F.var_samp("k").alias("spread")).collect():
        assert abs(r["mean"] - r.rate) < 5 * math.sqrt(r.rate / 400)
        assert 0.6 < r.spread / r.rate < 1.4


def test_one_short_text_fills_its_share(spark):
    texts = [(1, "x" * 10, "small"), *((i, "y" * 1000, "large") for i in range(2, 42))]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    assert abs(mix_sources(docs, {"small": 1, "large": 1}).where("source = 'small'").count() - 2000) < 250


def test_sources_reach_their_weights(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("0123456789").alias("text"), F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source")
    )
    mixed = mix_sources(docs, {"small": 1, "large": 1}).cache()
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(sizes["small"] - 10_000) < 600 and abs(sizes["large"] - 10_000) < 600
    repeats = mixed.where("source = 'small'").groupBy("doc_id").count().agg(F.avg("count"), F.max("count")).first()
    assert 4.5 < repeats[0] < 5.5 and repeats[1] > 9
    assert mixed.exceptAll(mix_sources(docs.repartition(7), {"small": 1, "large": 1})).count() == 0
    ids = [r.doc_id for r in mixed.limit(500).collect()]
    assert sum(a < b for a, b in zip(ids, ids[1:])) < 350  # no longer in order
    assert mix_sources(docs, {"small": 1}).where("source = 'large'").count() == 0


def test_odd_rows_keep_their_columns(spark):
    docs = odd_documents(spark)
    mixed = mix_sources(docs, seed=3)
    assert mixed.columns == [c for c in docs.columns if c != "copy"] + ["copy"]
    assert mixed.count() > 0 and mixed.where("copy < 1").count() == 0
    assert mix_sources(docs.where("false")).count() == 0
