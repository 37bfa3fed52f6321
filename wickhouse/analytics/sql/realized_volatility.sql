WITH minutes AS ${clean_minutes}, changes AS (
    SELECT c.symbol, c.exchange, c."day", ln(c."close" / p."close") AS r
    FROM minutes c JOIN minutes p ON p.symbol = c.symbol AND p.exchange = c.exchange AND p.ms = c.ms - 60000
)
SELECT symbol, exchange, "day", count(*) AS return_count, sqrt(sum(r * r)) AS volatility,
       sqrt(sum(least(r, 0) ^ 2)) AS downside_volatility,
       sqrt(sum(sum(r * r)) OVER (
           PARTITION BY symbol, exchange ORDER BY "day" RANGE INTERVAL 6 DAY PRECEDING)) AS volatility_7d
FROM changes
GROUP BY symbol, exchange, "day"
