-- Minute candles on the grid, whatever their numbers.
SELECT symbol, exchange, "timestamp" AS ms
FROM raw_ohlc
WHERE "interval" = '1m' AND "timestamp" > 10000000000 AND "timestamp" % 60000 = 0
