"""Turn raw documents into training tokens: judge, de-duplicate, decontaminate, mix, write.

Each stage takes ``(spark, docs, folder)``: the documents that the stage before
it kept, and the folder of stored tables.  All but the last return documents
with the columns they came with; the mixture adds ``copy``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.llm.decontaminate import without_leaks
from streamkit.llm.mixture import mix_sources
from streamkit.llm.quality import KEEP_SCORE, fit_quality, is_held_out, quality_score
from streamkit.llm.simhash import one_of_each
from streamkit.llm.stored import stored
from streamkit.llm.token_files import token_index

#: Another seed gives another order of the training data.
ORDER_SEED = 7


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~is_held_out())
    return docs.where(quality_score(docs, fit_quality(docs, labels)) >= KEEP_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: three-word shingles, two bits."""
    return one_of_each(docs, shingle_words=3, max_bits=2)


def keep_clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin out sources towards even shares, in random order; ``copy`` tells a document's copies apart."""
    return mix_sources(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents as token files, sources and copies well mixed, and return where each one lies in them."""
    place = F.xxhash64(F.lit(ORDER_SEED), "doc_id", "text", "copy")
    return token_index(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), order=[place])


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_clean),
    ("source mixture", mix),
    ("token files", write_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents, each from the table that the one before it wrote."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
