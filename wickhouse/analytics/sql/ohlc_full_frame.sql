SELECT * EXCLUDE (timeframe, pct_change) FROM ${bronze_gold} WHERE timeframe = '1h'
