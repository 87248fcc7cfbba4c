"""Structured Streaming jobs that process the rating change feed and incoming text lines."""
