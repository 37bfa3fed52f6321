WITH minutes AS ${clean_minutes}
SELECT b.symbol, b."timestamp", b."close" AS binance_close, max(k.ms) AS kucoin_timestamp,
       arg_max(k."close", k.ms) AS kucoin_close, (kucoin_close - b."close") / b."close" AS spread
FROM (SELECT * FROM minutes WHERE exchange = 'binance') b
LEFT JOIN (SELECT * FROM minutes WHERE exchange = 'kucoin') k
  ON k.symbol = b.symbol AND k.ms BETWEEN b.ms - 300000 AND b.ms
GROUP BY b.symbol, b."timestamp", b."close"
