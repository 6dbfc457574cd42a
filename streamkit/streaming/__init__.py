"""Structured Streaming pieces: sources, exactly-once sinks, per-key state, count windows and the file tail."""
