"""Structured Streaming jobs: the streaming medallion, deduplication, windows, watermarks, scoring."""
