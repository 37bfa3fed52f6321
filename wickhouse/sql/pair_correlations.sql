WITH changes AS ${daily_returns}
SELECT a.exchange, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS days,
       CASE WHEN min(a.pct_change) < max(a.pct_change) AND min(b.pct_change) < max(b.pct_change)
            THEN corr(a.pct_change, b.pct_change) END AS correlation
FROM changes a JOIN changes b ON a.exchange = b.exchange AND a."day" = b."day" AND a.symbol < b.symbol
GROUP BY a.exchange, a.symbol, b.symbol
HAVING count(*) >= 10
