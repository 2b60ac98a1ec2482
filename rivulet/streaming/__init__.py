"""Structured Streaming jobs: the three pipelines, listeners and progress."""
