"""Structured Streaming jobs over the lap and result feeds."""
