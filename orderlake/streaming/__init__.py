"""Incremental ingestion and Structured Streaming jobs."""
