"""Structured Streaming jobs. Each takes streaming DataFrames, so it works with any source."""
