WITH epochs AS (SELECT "timestamp" AS epoch FROM raw_ohlc GROUP BY ALL)
SELECT candle.*, utc_timestamp, "session", COLUMNS('^is_(london|ny)')
FROM ${valid_bronze} candle JOIN ${dimension_of_epochs} ON epoch = "timestamp"
WHERE "interval" = '1m'
