"""Structured Streaming jobs over arriving listing files and change feeds."""
