"""Structured Streaming upkeep of the report tables as sheets arrive."""
