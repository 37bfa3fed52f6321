SELECT * FROM raw_ohlc
