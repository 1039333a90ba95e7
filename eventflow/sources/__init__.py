"""Sources and sinks: Parquet tables, comma-separated exports, text reports, message streams."""
