"""Structured Streaming jobs over the live graph's change events and new edge-file lines."""
