"""The quality classifier: held-out accuracy, calibration and odd texts."""

from __future__ import annotations

import os

import pytest
from odd_rows import odd_documents
from pyspark.sql import functions as F

from streamkit.llm.quality import document_quality, fit_quality, quality_score


def test_held_out_texts_are_told_apart(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = document_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    good, bad = found[found.quality == 1], found[found.quality == 0]
    assert (good.predicted == 1).mean() > 0.98 and (bad.predicted == 0).mean() > 0.85
    assert abs(found.score.mean() - found.quality.mean()) < 0.03


def test_every_row_gets_a_score(spark):
    texts = [f"plain words about topic {i} and more" for i in range(40)] + [f"### %%% {i} ***" for i in range(40)]
    docs = odd_documents(spark, *texts)
    labels = docs.select("doc_id", (F.col("doc_id") < 140).cast("int").alias("quality")).where("doc_id >= 100")
    model = fit_quality(docs, labels.union(spark.createDataFrame([(3, None), (4, 7)], "doc_id long, quality int")))
    scores = docs.select("doc_id", quality_score(docs, model).alias("score")).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    assert min(r.score for r in scores if 100 <= (r.doc_id or 0) < 140) > max(r.score for r in scores if (r.doc_id or 0) >= 140)
    assert docs.where("false").select(quality_score(docs, model)).count() == 0


def test_one_kind_of_label_is_refused(spark):
    docs = odd_documents(spark)
    with pytest.raises(ValueError, match="both qualities"):
        fit_quality(docs, docs.select("doc_id", F.lit(1).alias("quality")))
