WITH bars AS (
    SELECT symbol, exchange, "day", "session", arg_min("open", ms) AS "open", max(high) AS high,
           min(low) AS low, arg_max("close", ms) AS "close", sum(volume) AS volume,
           count(*) AS candles, min(ms) AS first_ms
    FROM ${clean_minutes}
    GROUP BY ALL
)
SELECT * EXCLUDE (first_ms), ("close" - lag("close") OVER series) / lag("close") OVER series AS pct_change
FROM bars
WINDOW series AS (PARTITION BY symbol, exchange ORDER BY first_ms)
