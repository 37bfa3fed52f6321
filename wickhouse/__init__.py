"""A PySpark data warehouse for OHLCV candles from multiple exchanges."""

__version__ = "0.1.0"
