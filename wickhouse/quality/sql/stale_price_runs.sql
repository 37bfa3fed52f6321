SELECT symbol, exchange, min(ms) AS run_start, max(ms) AS run_end, count(*) AS "minutes",
       "close" AS price, sum(volume) AS volume
FROM (
    SELECT *, ms // 60000 - row_number() OVER (PARTITION BY symbol, exchange, "close" ORDER BY ms) AS run
    FROM ${clean_minutes}
    WHERE high = low
)
GROUP BY symbol, exchange, "close", run
HAVING count(*) >= 3
