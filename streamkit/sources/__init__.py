"""Readers and writers: stored tables, text folders, Kafka, JDBC dimensions and shard files."""
