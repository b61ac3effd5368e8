"""Structured Streaming jobs over the title and rating feeds."""
