"""Structured Streaming jobs that keep the warehouse layers and streaming tables up to date."""
