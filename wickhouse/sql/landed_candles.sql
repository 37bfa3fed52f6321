-- The first valid copy of each candle in the responses.
SELECT "timestamp", "open", high, low, "close", volume, symbol, "interval", exchange
FROM ${judged_entries}
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY "timestamp", symbol, exchange ORDER BY batch_id, pos) = 1
