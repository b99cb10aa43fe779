"""Structured Streaming versions of the running reports over arriving order lines."""
