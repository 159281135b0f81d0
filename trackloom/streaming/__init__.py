"""Structured Streaming jobs that incrementally update tables as pages and log rows arrive."""
