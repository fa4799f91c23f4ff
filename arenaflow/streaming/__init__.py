"""Structured Streaming jobs whose final output equals their batch twins."""
