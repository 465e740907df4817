"""Structured Streaming jobs over landing export files."""
