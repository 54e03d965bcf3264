"""Structured Streaming: hit ingest and live session counts."""
