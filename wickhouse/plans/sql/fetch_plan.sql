SELECT exchange, symbol, mark,
       if(exchange = 'kucoin' AND suffix(symbol, 'USDT'), left(symbol, -4) || '-USDT', symbol) AS api_symbol,
       if(exchange = 'kucoin', '1min', '1m') AS api_interval,
       if(exchange = 'kucoin', mark // 1000, mark + 1) AS start_at,
       if(exchange = 'kucoin', NULL, 1000) AS page_limit
FROM (SELECT DISTINCT exchange, symbol FROM markets WHERE exchange IN ('binance', 'kucoin'))
LEFT JOIN (
    SELECT exchange, symbol, max("timestamp") AS mark FROM raw_ohlc WHERE "interval" = '1m' GROUP BY ALL
) USING (exchange, symbol)
