"""Structured Streaming jobs over export lines arriving as files in a landing folder."""
