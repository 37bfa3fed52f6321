WITH epochs AS (SELECT * FROM dim_epochs)
SELECT fact_candles.*, utc_timestamp, "session", COLUMNS('^is_(london|ny)')
FROM fact_candles JOIN ${dimension_of_epochs} ON epoch = "timestamp"
