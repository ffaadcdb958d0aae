"""Structured Streaming jobs: continuous ingestion and continuously refreshed marts."""
