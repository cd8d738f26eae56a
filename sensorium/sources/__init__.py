"""Sources and sinks: the given Parquet tables, the topic, the hot table and the archive."""
