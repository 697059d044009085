"""Structured Streaming jobs over landed files and the live result feed."""
