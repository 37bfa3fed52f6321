WITH minutes AS ${clean_minutes}, quoted AS (
    SELECT *, quote_asset || 'USDT' AS rate_symbol
    FROM minutes LEFT JOIN (SELECT DISTINCT * FROM markets) USING (symbol, exchange)
), priced AS (
    SELECT c.*, CASE WHEN quote_asset = 'USDT' THEN 1 WHEN c.ms - r.ms <= 3600000 THEN r."close" END AS rate
    FROM quoted c ASOF LEFT JOIN minutes r
      ON r.exchange = c.exchange AND r.symbol = c.rate_symbol AND c.ms >= r.ms
), days AS (
    SELECT symbol, exchange, "day", count(*) AS candles, count(*) - count(rate) AS unpriced,
           coalesce(sum("close" * volume * rate), 0) AS turnover
    FROM priced
    GROUP BY ALL
)
SELECT *, turnover / nullif(sum(turnover) OVER (PARTITION BY "day"), 0) AS "share" FROM days
