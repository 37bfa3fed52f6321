-- Valid minute candles on the grid with positive prices, and their time attributes.
SELECT *,
       "timestamp" AS ms,
       epoch_ms(ms)::DATE AS "day",
       hour(epoch_ms(ms))::INTEGER AS "hour",
       CASE WHEN "hour" <= 7 THEN 'ASIA' WHEN "hour" <= 12 THEN 'LONDON'
            WHEN "hour" <= 21 THEN 'NEW_YORK' ELSE 'OFF' END AS "session"
FROM ${valid_bronze}
WHERE "interval" = '1m' AND "timestamp" > 10000000000 AND "timestamp" % 60000 = 0 AND low > 0
