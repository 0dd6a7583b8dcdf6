"""Structured Streaming jobs over arriving award rows."""
