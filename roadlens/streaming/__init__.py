"""Structured Streaming jobs over position reports, report lines and messages."""
