"""Structured Streaming versions of the incremental loads and live boards."""
