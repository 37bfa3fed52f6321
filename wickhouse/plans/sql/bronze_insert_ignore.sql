SELECT "timestamp", "open", high, low, "close", volume, symbol, "interval", exchange, arrival_id
FROM ${judged_feed} ANTI JOIN raw_ohlc USING ("timestamp", symbol, "interval", exchange)
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY "timestamp", symbol, "interval", exchange ORDER BY arrival_id) = 1
