SELECT symbol, exchange, "day", arg_max("close", ms) AS "close"
FROM ${clean_minutes}
GROUP BY ALL
