WITH candles AS (
    SELECT *
    FROM (FROM fact_candles UNION ALL FROM ${valid_bronze} WHERE "timestamp" > ${fact_mark})
    WHERE "interval" = '1m'
      AND "timestamp" IN (SELECT epoch FROM dim_epochs UNION SELECT "timestamp" FROM raw_ohlc)
)
SELECT g.*, s.start_ms IS NULL AS is_new
FROM ${gold_of_candles} g
LEFT JOIN (SELECT *, epoch_ms(start_ms) AS tf_time FROM stored_bars) s
     USING (timeframe, symbol, exchange, tf_time)
