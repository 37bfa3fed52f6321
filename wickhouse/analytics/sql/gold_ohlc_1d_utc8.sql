WITH bars AS (
    SELECT symbol, exchange, (hourly.tf_time + INTERVAL 8 HOUR)::DATE::TIMESTAMP AS tf_time,
           arg_min("open", hourly.tf_time) AS "open", max(high) AS high, min(low) AS low,
           arg_max("close", hourly.tf_time) AS "close", sum(volume) AS volume
    FROM ${bronze_gold} hourly
    WHERE timeframe = '1h'
    GROUP BY 1, 2, 3
)
SELECT *, ("close" - lag("close") OVER series) / nullif(lag("close") OVER series, 0) AS pct_change
FROM bars
WINDOW series AS (PARTITION BY symbol, exchange ORDER BY tf_time)
