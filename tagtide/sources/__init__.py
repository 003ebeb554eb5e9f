"""Sources and sinks: Parquet tables, topics and incrementally maintained tables."""
