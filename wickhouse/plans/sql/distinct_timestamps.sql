SELECT "timestamp" AS epoch FROM raw_ohlc GROUP BY ALL
