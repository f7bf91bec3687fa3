"""Structured Streaming jobs over order lines as they reach head office."""
