"""Structured Streaming jobs over change-table file streams."""
