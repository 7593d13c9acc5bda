"""Structured Streaming jobs over shipped lines and the event feed."""
