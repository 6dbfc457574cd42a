"""Go on from the state that a stopped streaming job has left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamkit.streaming.io import stream_parquet


def saved_state(spark: SparkSession, checkpoint: str, operator: str, **options: str) -> DataFrame:
    """The state of a stopped job's ``operator`` as its last micro-batch left it.

    ``operator`` is the name in Spark's state metadata, such as
    ``stateStoreSave`` for a grouped aggregation.  Returns the columns of the
    key, then those of the value.
    """
    known = spark.read.format("state-metadata").load(checkpoint).where(f"operatorName = '{operator}'")
    reader = spark.read.format("statestore").option("operatorId", known.first()["operatorId"]).options(**options)
    return reader.load(checkpoint).select("key.*", "value.*")


def go_on_from(records: DataFrame, earlier: DataFrame, folder: str) -> DataFrame:
    """The stream ``records``, led by the totals ``earlier`` of a stopped job as rows of their own.

    The totals are written to ``folder``, which the stream reads once like any
    other source: its aggregates take them into their state.  Columns that the
    stopped job did not keep are null in them.
    """
    earlier.write.parquet(folder)
    return records.unionByName(stream_parquet(records.sparkSession, folder, earlier.schema), allowMissingColumns=True)
