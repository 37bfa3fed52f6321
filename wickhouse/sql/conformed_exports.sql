-- Each distinct export line in the candle schema.
WITH parsed AS (
    SELECT line_id, exchange, try_cast(line AS JSON) AS j FROM (SELECT DISTINCT * FROM candle_exports)
), texts AS (
    SELECT line_id, exchange,
           [coalesce(j ->> ('$.' || name), j ->> ('$.' || name[1])) FOR name IN
            ['timestamp', 'open', 'high', 'low', 'close', 'volume', 'symbol', 'interval']] AS f
    FROM parsed
), typed AS (
    SELECT *,
           if(regexp_full_match(f[1], '[+-]?\d+'), try_cast(f[1] AS HUGEINT), NULL) AS t,
           [if(regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               AND isfinite(try_cast(x AS DOUBLE)), try_cast(x AS DOUBLE), NULL) FOR x IN f] AS n
    FROM texts
)
SELECT line_id, try_cast(if(t > 10000000000, t, t * 1000) AS BIGINT) AS "timestamp",
       n[2] AS "open", n[3] AS high, n[4] AS low, n[5] AS "close", n[6] AS volume,
       replace(f[7], '-', '') AS symbol, if(f[8] = '1min', '1m', f[8]) AS "interval", exchange,
       "timestamp" IS NOT NULL AND list_count(n[2:6]) = 5 AND list_count(f[7:8]) = 2 AS complete
FROM typed
