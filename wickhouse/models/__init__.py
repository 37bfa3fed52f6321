"""Models that are fitted on candles, stored as tables and applied to new data."""
