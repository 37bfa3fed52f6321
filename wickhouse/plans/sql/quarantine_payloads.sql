SELECT batch_id, pos, exchange, symbol, reason FROM ${judged_entries} WHERE reason IS NOT NULL
UNION ALL
SELECT batch_id, -1, exchange, symbol,
       if(exchange IN ('binance', 'kucoin'), 'bad_payload', 'unknown_exchange')
FROM ${responses}
WHERE entries IS NULL
