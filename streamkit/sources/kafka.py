"""Kafka topics as DataFrames.

:func:`stream_kafka` and :func:`read_kafka` subscribe to a topic through
Spark's Kafka source, from the earliest offset unless told otherwise; the
query checkpoint, not the consumer group, owns the offsets.  Both need the
``spark-sql-kafka`` package on the cluster.  :func:`recorded_topic` reads
messages already stored in Kafka's row shape (``topic, partition, offset,
timestamp, timestamp_type, key, value``), as a batch or as a file stream, so
that every downstream step is the same for live and stored topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamkit.functions.fields import is_utf8

KAFKA_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def kafka_options(servers: str, topic: str, starting_offsets: str = "earliest", **extra: str) -> dict[str, str]:
    """Source options for one topic; ``extra`` keys use dots as in Spark."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    opts.update(extra)
    return opts


def stream_kafka(spark: SparkSession, servers: str, topic: str, max_offsets_per_trigger: int | None = None, **extra: str) -> DataFrame:
    """Unbounded DataFrame of the topic's messages, from the earliest offset."""
    opts = kafka_options(servers, topic, **extra)
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return spark.readStream.format("kafka").options(**opts).load()


def read_kafka(spark: SparkSession, servers: str, topic: str, **extra: str) -> DataFrame:
    """Bounded DataFrame of the topic from the earliest to the latest offset."""
    return spark.read.format("kafka").options(**kafka_options(servers, topic, **extra)).load()


def recorded_topic(spark: SparkSession, path: str, stream: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages stored in Kafka's row shape under ``path`` (Parquet)."""
    if not stream:
        return spark.read.schema(KAFKA_SCHEMA).parquet(path)
    reader = spark.readStream.schema(KAFKA_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def decode_messages(df: DataFrame) -> DataFrame:
    """Add ``decodable`` and the UTF-8 text of ``key`` and ``value``.

    A text is null if its bytes are, or if they are not valid UTF-8;
    ``decodable`` says that neither is invalid.
    """
    return df.select(
        *df.columns,
        (is_utf8("key") & is_utf8("value")).alias("decodable"),
        F.when(is_utf8("key"), F.col("key").cast("string")).alias("key_text"),
        F.when(is_utf8("value"), F.col("value").cast("string")).alias("value_text"),
    )
