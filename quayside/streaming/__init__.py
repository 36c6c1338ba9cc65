"""Structured Streaming jobs over the raw report stream."""
