"""Structured Streaming versions of the running analyses."""
