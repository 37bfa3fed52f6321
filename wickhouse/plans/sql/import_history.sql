SELECT *, NULL::BIGINT AS line_id FROM raw_ohlc
UNION ALL BY NAME
SELECT * EXCLUDE (complete)
FROM ${conformed_exports} e ANTI JOIN raw_ohlc USING ("timestamp", symbol, "interval", exchange)
WHERE complete AND least(low, volume) >= 0 AND "open" BETWEEN low AND high AND "close" BETWEEN low AND high
  AND ("interval" <> '1m' OR "timestamp" % 60000 = 0)
QUALIFY row_number() OVER (PARTITION BY "timestamp", symbol, "interval", exchange ORDER BY line_id) = 1
