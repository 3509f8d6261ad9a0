"""Parquet tables with atomic commits, table maintenance, and shared scratch space."""
