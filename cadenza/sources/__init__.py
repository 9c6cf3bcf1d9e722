"""Sources and sinks: Parquet tables, JSON slice files, submission files."""
