"""Readers and writers: raw Parquet tables, CSV exports, JSON requests."""
