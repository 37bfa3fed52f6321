SELECT "timestamp", symbol, "interval", exchange, count(*) AS copies,
       count(DISTINCT arrival_id) AS deliveries,
       count(DISTINCT ("open", high, low, "close", volume)) AS versions,
       min(arrival_id) AS first_arrival_id, max(arrival_id) AS last_arrival_id
FROM candle_feed
WHERE "timestamp" IS NOT NULL AND symbol || "interval" || exchange IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
