"""Structured Streaming jobs over arriving smell reports."""
