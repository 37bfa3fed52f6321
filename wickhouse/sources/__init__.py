"""Readers and decoders for the warehouse's data sources."""
