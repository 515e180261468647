"""Structured Streaming versions of the incremental loads."""
