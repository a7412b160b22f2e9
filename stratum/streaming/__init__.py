"""Incremental ingest with Structured Streaming: each landing file once, resumable."""
