"""Streaming and incremental pipelines: running counts, sessions, ingestion."""
