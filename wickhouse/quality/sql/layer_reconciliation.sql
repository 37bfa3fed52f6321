SELECT symbol, exchange,
       count(*) FILTER (b = f) AS matching,
       count(*) FILTER (b <> f) AS differing,
       count(*) FILTER (f IS NULL AND "timestamp" > ${fact_mark}) AS pending,
       count(*) FILTER (f IS NULL AND "timestamp" <= ${fact_mark}) AS skipped,
       count(*) FILTER (b IS NULL) AS fact_only,
       count(*) FILTER (f IS NOT NULL AND "timestamp" NOT IN (SELECT epoch FROM dim_epochs)) AS no_dimension
FROM (SELECT *, ["open", high, low, "close", volume] AS b FROM raw_ohlc WHERE "interval" = '1m')
FULL JOIN (SELECT *, ["open", high, low, "close", volume] AS f FROM fact_candles WHERE "interval" = '1m')
USING ("timestamp", symbol, exchange)
GROUP BY symbol, exchange
