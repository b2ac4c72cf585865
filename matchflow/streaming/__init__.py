"""Structured Streaming jobs over the landing folder: each file is processed once as it lands."""
