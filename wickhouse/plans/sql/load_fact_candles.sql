SELECT *
FROM ${valid_bronze} ANTI JOIN fact_candles USING ("timestamp", symbol, "interval", exchange)
WHERE "interval" = '1m'
