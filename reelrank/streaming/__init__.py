"""Structured Streaming jobs over the form and request logs."""
