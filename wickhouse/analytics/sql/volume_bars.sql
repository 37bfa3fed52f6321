WITH running AS (
    SELECT *, 60 * avg(volume) OVER (PARTITION BY symbol, exchange) AS bar_size,
           coalesce(sum(volume) OVER (
               PARTITION BY symbol, exchange ORDER BY ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), 0) AS traded
    FROM ${clean_minutes}
)
SELECT symbol, exchange, if(bar_size = 0, 0, floor(traded / bar_size + 1e-9))::BIGINT AS bar_no,
       min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS candles, arg_min("open", ms) AS "open",
       max(high) AS high, min(low) AS low, arg_max("close", ms) AS "close", sum(volume) AS volume
FROM running
GROUP BY ALL
