"""Incremental ingest of request exports with Structured Streaming."""
