"""Data sources and sinks: Parquet tables, CSV files, topics and stores."""
