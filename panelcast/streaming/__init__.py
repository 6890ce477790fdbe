"""Structured Streaming jobs that keep derived tables current as raw rows arrive."""
