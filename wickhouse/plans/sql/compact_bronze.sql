SELECT t::DATE AS "day", count(*) AS row_count, count(DISTINCT (symbol, exchange)) AS series_count,
       min(t) AS first_time, max(t) AS last_time
FROM (
    SELECT *, epoch_ms(if("timestamp" > 10000000000, "timestamp", "timestamp" * 1000)) AS t FROM raw_ohlc
)
GROUP BY ALL
