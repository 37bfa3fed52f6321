SELECT symbol, exchange, date_trunc('hour', epoch_ms(ms)) AS tf_time, arg_min("open", ms) AS "open",
       max(high) AS high, min(low) AS low, arg_max("close", ms) AS "close", sum(volume) AS volume,
       count(*) AS candles
FROM ${first_minutes}
GROUP BY ALL
