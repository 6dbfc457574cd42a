"""Source readers whose systems cannot run here: what they ask Spark for."""

from __future__ import annotations

from types import SimpleNamespace

from streamkit.sources import jdbc, kafka


class RecordingReader:
    """Stands in for ``spark.read``: records the JDBC calls it receives."""

    def __init__(self, bounds_row):
        self.calls = []
        self.bounds_row = bounds_row

    def jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, predicates=None, properties=None):
        self.calls.append(dict(url=url, table=table, column=column, lower=lowerBound, upper=upperBound,
                               parts=numPartitions, predicates=predicates, properties=properties))
        if table.startswith("(SELECT MIN"):
            return SimpleNamespace(first=lambda: self.bounds_row)
        return "frame"


def test_dimension_read_splits_numeric_column_into_ranges():
    reader = RecordingReader({"lo": 1, "hi": 480})
    spark = SimpleNamespace(read=reader)
    out = jdbc.read_dimension(spark, "jdbc:db://host/app", "activity_mapping", {"user": "u"}, partition_column="version", num_partitions=4)
    assert out == "frame"
    bounds_call, read_call = reader.calls
    assert "MIN(version)" in bounds_call["table"] and "MAX(version)" in bounds_call["table"]
    assert (read_call["column"], read_call["lower"], read_call["upper"], read_call["parts"]) == ("version", 1, 480, 4)
    assert read_call["properties"]["fetchsize"] == "10000" and read_call["properties"]["user"] == "u"


def test_dimension_read_with_predicates_or_single_range():
    reader = RecordingReader({"lo": 3, "hi": 3})
    spark = SimpleNamespace(read=reader)
    jdbc.read_dimension(spark, "jdbc:db://h/a", "t", predicates=["id < 'M'", "id >= 'M' OR id IS NULL"])
    assert reader.calls[-1]["predicates"] == ["id < 'M'", "id >= 'M' OR id IS NULL"]
    jdbc.read_dimension(spark, "jdbc:db://h/a", "t", partition_column="version")
    assert reader.calls[-1]["column"] is None and reader.calls[-1]["table"] == "t"


def test_kafka_source_starts_from_earliest_offset():
    opts = kafka.kafka_options("broker:9092", "user-activity")
    assert opts["subscribe"] == "user-activity"
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.bootstrap.servers"] == "broker:9092"
    assert opts["failOnDataLoss"] == "true"


def test_recorded_topic_has_kafka_row_shape(spark, scratch):
    rows = [("user-activity", 0, 5, None, 0, b"u1", b"u1,A001,09:00")]
    spark.createDataFrame(rows, kafka.KAFKA_SCHEMA).write.parquet(f"{scratch}/topic")
    df = kafka.recorded_topic(spark, f"{scratch}/topic")
    assert [f.name for f in df.schema.fields] == ["topic", "partition", "offset", "timestamp", "timestamp_type", "key", "value"]
    decoded = kafka.decode_messages(df).select("key_text", "value_text").first()
    assert tuple(decoded) == ("u1", "u1,A001,09:00")
