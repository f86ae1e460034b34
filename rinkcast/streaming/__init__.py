"""Structured Streaming jobs that keep collection and rolling tables current."""
