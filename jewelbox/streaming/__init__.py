"""Structured Streaming jobs over arriving tracking-event files."""
