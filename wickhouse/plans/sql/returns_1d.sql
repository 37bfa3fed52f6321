SELECT * EXCLUDE (timeframe) FROM ${silver_gold} WHERE timeframe = '1d'
