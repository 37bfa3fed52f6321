WITH minutes AS ${clean_minutes}, crosses AS (
    SELECT * FROM minutes JOIN (SELECT DISTINCT * FROM markets) USING (symbol, exchange)
    WHERE base_asset <> 'USDT' AND quote_asset <> 'USDT'
)
SELECT c.symbol, c.exchange, c."timestamp", c."close",
       if(c.ms - b.ms <= 300000, b."close", NULL) AS base_price,
       if(c.ms - q.ms <= 300000, q."close", NULL) AS quote_price,
       base_price / quote_price AS implied, c."close" / implied AS ratio
FROM crosses c
ASOF LEFT JOIN minutes b ON b.exchange = c.exchange AND b.symbol = c.base_asset || 'USDT' AND c.ms >= b.ms
ASOF LEFT JOIN minutes q ON q.exchange = c.exchange AND q.symbol = c.quote_asset || 'USDT' AND c.ms >= q.ms
