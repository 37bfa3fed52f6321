"""Parquet tables and scratch space on any file system that Spark supports."""
