"""Structured Streaming jobs that incrementally update tables as records arrive."""
