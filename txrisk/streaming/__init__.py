"""Structured Streaming jobs: ingest, live customer features, scoring."""
