"""streamkit: stream and table analytics on Spark.

Composable ``DataFrame -> DataFrame`` functions for line ingestion, parsing,
word counts, running totals, count, tumbling, sliding and session windows,
dimension and service enrichment, and resumable streaming aggregation.
"""

__version__ = "0.1.0"
