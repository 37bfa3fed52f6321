SELECT row_number() OVER (ORDER BY "timestamp", symbol, exchange) AS seq, * FROM ${minutes_above_mark}
