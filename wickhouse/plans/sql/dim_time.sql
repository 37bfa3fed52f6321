WITH epochs AS (SELECT "timestamp" AS epoch FROM raw_ohlc GROUP BY ALL)
SELECT * FROM ${dimension_of_epochs}
