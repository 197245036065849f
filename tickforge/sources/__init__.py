"""Readers for the tick log, frames, rule and serving tables, and writers for sinks."""
