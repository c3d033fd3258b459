"""Structured Streaming jobs that keep analysis figures current as rows arrive."""
