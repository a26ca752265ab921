"""Data sources and sinks: Parquet tables, forecast JSON, station register CSV and SQL databases."""
