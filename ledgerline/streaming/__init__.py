"""Structured Streaming jobs over landed transfer files."""
