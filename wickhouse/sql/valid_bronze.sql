-- Bronze rows of any interval whose numbers are possible.
SELECT *
FROM raw_ohlc
WHERE isfinite("open") AND isfinite(high) AND isfinite(low) AND isfinite("close") AND isfinite(volume)
  AND least("open", high, low, "close", volume) >= 0
  AND "open" BETWEEN low AND high AND "close" BETWEEN low AND high
