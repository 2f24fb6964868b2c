"""Structured Streaming jobs over landing order records."""
