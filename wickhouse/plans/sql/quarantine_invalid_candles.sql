SELECT DISTINCT arrival_id, batch_id, "timestamp", symbol, "interval", exchange, reason
FROM ${judged_feed}
WHERE reason IS NOT NULL
