"""Data quality audits for the feed and warehouse layers: gaps, duplicates, bad prices and drift."""
