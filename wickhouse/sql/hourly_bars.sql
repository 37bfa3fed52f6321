SELECT symbol, exchange, epoch_ms(ms - ms % 3600000) AS tf_time,
       arg_min("open", ms) AS "open", max(high) AS high, min(low) AS low,
       arg_max("close", ms) AS "close", sum(volume) AS volume
FROM ${clean_minutes}
GROUP BY ALL
