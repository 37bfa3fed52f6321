WITH bars AS ${hourly_bars}, changes AS (
    SELECT c.symbol, c.exchange, (c."close" - p."close") / p."close" AS own,
           avg(own) OVER (PARTITION BY c.tf_time) AS market
    FROM bars c JOIN bars p
      ON p.symbol = c.symbol AND p.exchange = c.exchange AND p.tf_time = c.tf_time - INTERVAL 1 HOUR
)
SELECT symbol, exchange, count(*) AS "hours",
       if(min(market) < max(market), regr_slope(own, market), NULL) AS beta,
       if(min(market) < max(market) AND min(own) < max(own), corr(own, market), NULL) AS correlation
FROM changes
GROUP BY symbol, exchange
HAVING count(*) >= 3
