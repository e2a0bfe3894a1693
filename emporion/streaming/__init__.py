"""Structured Streaming versions of the file load and request scoring."""
