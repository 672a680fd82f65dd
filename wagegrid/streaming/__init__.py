"""Structured Streaming versions of the filing jobs."""
