"""Structured Streaming jobs that keep trip counts current as raw rows arrive."""
