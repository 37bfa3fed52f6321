SELECT symbol, "timestamp", count(*) AS exchanges,
       if(sum(volume) = 0, avg("close"), sum("close" * volume) / sum(volume)) AS price,
       max(high) AS high, min(low) AS low, sum(volume) AS volume,
       first(exchange ORDER BY volume DESC, exchange) AS top_exchange,
       max(volume) / nullif(sum(volume), 0) AS top_share
FROM ${clean_minutes}
GROUP BY symbol, "timestamp"
