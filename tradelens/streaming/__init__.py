"""Structured Streaming jobs that keep reports current as customs rows arrive."""
