"""Structured Streaming jobs that update tables as responses and stat lines arrive."""
