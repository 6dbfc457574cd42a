"""The corpus pipeline from stored documents to token files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run


def test_each_stage_works_on_what_the_one_before_kept(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs, sizes = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in STAGES[:3]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = kept.cache()
        sizes.append(docs.count())
    assert 1000 > sizes[0] > sizes[1] > sizes[2] > 500


def test_run_returns_the_written_documents(spark, data_dir):
    found = run(spark, os.path.join(data_dir, "sf0.001"))
    rows = sorted((r.start, r.n_tokens) for r in found.collect())
    assert len(rows) > 50 and all(a + n == b for (a, n), (b, _) in zip(rows, rows[1:]))


def test_written_documents_are_mixed(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(300)
    copies = docs.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(4))))
    found = STAGES[-1][1](spark, copies, folder).orderBy("start").collect()
    ids = [r.doc_id for r in found]
    assert len(ids) == 4 * docs.count()
    assert sum(a == b for a, b in zip(ids, ids[1:])) < 30  # copies lie apart
    assert 0.4 < sum(a < b for a, b in zip(ids, ids[1:])) / len(ids) < 0.6
