SELECT * EXCLUDE (timeframe, pct_change) FROM ${silver_gold} WHERE timeframe = '1d'
