SELECT * EXCLUDE (timeframe) FROM ${bronze_gold} WHERE timeframe = '1d'
