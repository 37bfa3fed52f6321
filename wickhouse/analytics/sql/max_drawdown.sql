WITH falls AS (
    SELECT symbol, exchange, ms, "close",
           max("close") OVER (PARTITION BY symbol, exchange ORDER BY ms) AS peak,
           (peak - "close") / peak AS drawdown
    FROM ${clean_minutes}
), troughs AS (
    SELECT * FROM falls
    WHERE drawdown > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange ORDER BY drawdown DESC, ms) = 1
)
SELECT symbol, exchange, max(f.drawdown) AS max_drawdown, min(f.ms) FILTER (f."close" = t.peak) AS peak_ms,
       t.peak AS peak_close, t.ms AS trough_ms, t."close" AS trough_close,
       min(f.ms) FILTER (f.ms > t.ms AND f."close" >= t.peak) AS recovery_ms
FROM falls f LEFT JOIN troughs t USING (symbol, exchange)
GROUP BY ALL
