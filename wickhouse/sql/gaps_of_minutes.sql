-- The gaps within each series of a relation named minutes.
SELECT symbol, exchange, ms + 60000 AS gap_start, next_ms - 60000 AS gap_end,
       (next_ms - ms) // 60000 - 1 AS missing
FROM (SELECT *, lead(ms) OVER (PARTITION BY symbol, exchange ORDER BY ms) AS next_ms FROM minutes)
WHERE next_ms - ms > 60000
