"""Structured Streaming jobs over landed headlines."""
