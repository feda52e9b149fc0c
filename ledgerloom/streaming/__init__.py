"""Structured Streaming jobs: incremental reconciliation and exactly-once upload ingest."""
