"""Incremental (Structured Streaming) maintenance of the fact and its views."""
