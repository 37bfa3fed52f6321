"""Bars, indicators and market statistics computed from minute candles."""
