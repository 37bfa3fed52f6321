SELECT * EXCLUDE (pct_change) FROM ${silver_gold}
