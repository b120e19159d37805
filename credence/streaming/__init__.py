"""Structured Streaming jobs: incremental rollups, extract ingestion and scoring."""
