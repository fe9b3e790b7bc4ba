"""Structured Streaming jobs over landed search payloads."""
