-- UTC+8 keeps the hours whole, so each hourly bar can stand in as a candle on the local clock.
WITH hours AS (SELECT * FROM ${silver_gold} WHERE timeframe = '1h')
SELECT * FROM (
    WITH candles AS (
        SELECT * EXCLUDE (timeframe, tf_time), epoch_ms(tf_time + INTERVAL 8 HOUR) AS local_ms,
               if(local_ms > 10000000000, local_ms, local_ms // 1000) AS "timestamp"
        FROM hours
    )
    SELECT * FROM ${gold_of_candles}
)
