SELECT coalesce(max("timestamp"), 0) AS mark FROM fact_candles
