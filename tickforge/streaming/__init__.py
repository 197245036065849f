"""Structured Streaming jobs over the tick log."""
