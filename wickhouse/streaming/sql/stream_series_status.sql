WITH counted AS (
    SELECT *, max(ms) OVER (PARTITION BY symbol, exchange ORDER BY arrival_id) - ms AS lag_ms
    FROM ${first_minutes}
), delivered AS (
    SELECT symbol, exchange, count(DISTINCT arrival_id) AS deliveries FROM ${accepted_minutes} GROUP BY ALL
)
SELECT symbol, exchange, count(*) AS candles, max(ms) AS mark, arg_max("close", ms) AS last_close,
       deliveries - count(*) AS redelivered, count(*) FILTER (lag_ms > 3600000) AS late_candles,
       max(lag_ms) AS max_lag_ms
FROM counted JOIN delivered USING (symbol, exchange)
GROUP BY symbol, exchange, deliveries
