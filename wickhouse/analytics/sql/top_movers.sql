SELECT exchange, "day", side,
       (row_number() OVER (PARTITION BY exchange, "day", side ORDER BY abs(pct_change) DESC, symbol))::INTEGER AS "rank",
       symbol, "close", pct_change, count(*) OVER (PARTITION BY exchange, "day", side) AS side_count
FROM (SELECT *, if(pct_change > 0, 'gainer', 'loser') AS side FROM ${daily_returns})
WHERE pct_change <> 0
QUALIFY "rank" <= 5
