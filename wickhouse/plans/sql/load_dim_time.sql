WITH epochs AS (SELECT "timestamp" AS epoch FROM raw_ohlc EXCEPT SELECT epoch FROM dim_epochs)
SELECT * FROM ${dimension_of_epochs}
