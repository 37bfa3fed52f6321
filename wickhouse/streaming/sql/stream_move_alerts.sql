WITH windows AS (
    SELECT symbol, exchange, time_bucket(INTERVAL 5 MINUTE, epoch_ms(ms - earlier)) AS window_start,
           max(high) AS high, min(low) AS low, sum(volume) AS volume, count(*) AS candles
    FROM (SELECT *, unnest([0, 300000, 600000]) AS earlier FROM ${first_minutes})
    GROUP BY ALL
)
SELECT *, (high - low) / nullif(low, 0) AS "move" FROM windows WHERE "move" > 0.01
