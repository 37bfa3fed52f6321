WITH candles AS (
    SELECT * FROM fact_candles WHERE "interval" = '1m' AND "timestamp" IN (SELECT epoch FROM dim_epochs)
)
SELECT * FROM ${gold_of_candles}
