"""Structured Streaming jobs that ingest matrix and vector contributions."""
