"""Structured Streaming jobs over landing folders of invoice-line extracts."""
