"""Continuous forms of the ingest and summary jobs (Structured Streaming)."""
