SELECT batch_id, pos, symbol, len(fields)::INTEGER AS width, try_cast(t AS BIGINT) AS "timestamp",
       n[2] AS "open", n[3] AS high, n[4] AS low, n[5] AS "close", n[6] AS volume
FROM ${response_entries}
WHERE exchange = 'binance'
