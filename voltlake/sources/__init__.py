"""Data sources and sinks: topics, Parquet directories and SQL databases."""
