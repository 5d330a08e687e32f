"""Incremental (Structured Streaming) versions of the landing, parsing and aggregation jobs."""
