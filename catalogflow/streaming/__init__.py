"""Structured Streaming jobs over the revision log."""
