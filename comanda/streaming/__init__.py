"""Structured Streaming jobs over deliveries arriving as files."""
