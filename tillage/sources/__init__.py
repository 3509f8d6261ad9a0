"""Data sources: raw Parquet tables, CSV exports, replayed streams and sample data."""
