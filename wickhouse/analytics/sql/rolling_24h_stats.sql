SELECT symbol, exchange, "timestamp", "close", count(*) OVER last_day AS candles_24h,
       first_value("open") OVER last_day AS open_24h, max(high) OVER last_day AS high_24h,
       min(low) OVER last_day AS low_24h, sum(volume) OVER last_day AS volume_24h,
       ("close" - open_24h) / open_24h AS change_24h
FROM ${clean_minutes}
WINDOW last_day AS (PARTITION BY symbol, exchange ORDER BY ms RANGE 86399999 PRECEDING)
