"""Structured Streaming: the live feed as a stream, keyed per-stock state, idempotent sinks."""
