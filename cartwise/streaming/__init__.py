"""Structured Streaming jobs over the order and line feeds."""
