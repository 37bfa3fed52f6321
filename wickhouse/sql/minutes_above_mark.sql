SELECT * FROM raw_ohlc WHERE "interval" = '1m' AND "timestamp" > ${fact_mark}
