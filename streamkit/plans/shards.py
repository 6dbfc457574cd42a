"""Jobs over the lines of tailed shard files, rebuilt from their byte chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.operators.tokens import tokenize, word_counts
from streamkit.session import ship_package
from streamkit.sources.shards import complete_lines, file_lengths
from streamkit.sources.tables import read_table

MARKER = "halt"


def chunks(spark: SparkSession, base: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, base, "shard_chunks", ["shard", "seq", "data"])


def shard_lines(spark: SparkSession, base: str) -> DataFrame:
    """Complete lines of every shard file: ``shard, offset, value``."""
    return complete_lines(chunks(spark, base)).select("shard", "offset", "value")


def tail_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Space-separated word counts over the complete lines of all shard files."""
    lines = complete_lines(chunks(spark, base)).select("value")
    return word_counts(tokenize(lines, " ", token="word"), token="word").select("word", "count")


def shard_line_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per shard: complete, empty and marker lines, bytes read and bytes pending."""
    c = chunks(spark, base)
    lines = complete_lines(c)
    stats = lines.groupBy("shard").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("value") == "", 1)).alias("empty_lines"),
        F.count(F.when(F.col("value").startswith(MARKER), 1)).alias("marker_lines"),
        F.max("end").alias("bytes_read"),
    )
    sizes = file_lengths(c)
    joined = sizes.join(stats, "shard", "left")
    read = F.coalesce(F.col("bytes_read"), F.lit(0).cast("bigint"))
    return joined.select(
        "shard",
        F.coalesce("lines", F.lit(0).cast("bigint")).alias("lines"),
        F.coalesce("empty_lines", F.lit(0).cast("bigint")).alias("empty_lines"),
        F.coalesce("marker_lines", F.lit(0).cast("bigint")).alias("marker_lines"),
        read.alias("bytes_read"),
        (F.col("file_bytes") - read).alias("pending_bytes"),
    )
