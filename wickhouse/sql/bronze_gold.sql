WITH candles AS (SELECT * FROM ${valid_bronze} WHERE "interval" = '1m')
SELECT * FROM ${gold_of_candles}
