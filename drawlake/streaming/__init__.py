"""Structured Streaming jobs over landed tables as they grow."""
