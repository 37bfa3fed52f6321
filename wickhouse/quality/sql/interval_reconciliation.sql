WITH usable AS (
    SELECT *, if("interval" = '5m', 5, 15) AS length
    FROM ${valid_bronze}
    WHERE "timestamp" > 10000000000 AND "timestamp" % 60000 = 0
)
SELECT c."timestamp", c.symbol, c."interval", c.exchange, count(m."timestamp") AS minutes_found,
       arg_max(m."close", m."timestamp") AS rolled_close, sum(m.volume) AS rolled_volume,
       CASE WHEN minutes_found < c.length THEN 'incomplete'
            WHEN [arg_min(m."open", m."timestamp"), max(m.high), min(m.low), rolled_close]
                 = [c."open", c.high, c.low, c."close"]
                 AND abs(rolled_volume - c.volume) <= 1e-6 * greatest(rolled_volume, c.volume)
            THEN 'match' ELSE 'mismatch' END AS status
FROM (SELECT * FROM usable WHERE "interval" IN ('5m', '15m')) c
LEFT JOIN (SELECT * FROM usable WHERE "interval" = '1m') m
  ON m.symbol = c.symbol AND m.exchange = c.exchange
 AND m."timestamp" >= c."timestamp" AND m."timestamp" < c."timestamp" + c.length * 60000
GROUP BY c."timestamp", c.symbol, c."interval", c.exchange, c.length,
         c."open", c.high, c.low, c."close", c.volume
