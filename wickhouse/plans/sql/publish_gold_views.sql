SELECT * FROM ${silver_gold}
