-- Bars and returns of all five timeframes from a relation named candles.
WITH timed AS (
    SELECT *, epoch_ms(if("timestamp" > 10000000000, "timestamp", "timestamp" * 1000)) AS instant,
           unnest(['1h', '4h', '1d', '1w', '1mth']) AS timeframe
    FROM candles
), bars AS (
    SELECT timeframe, symbol, exchange,
           CASE timeframe WHEN '1h' THEN date_trunc('hour', instant)
                          WHEN '4h' THEN time_bucket(INTERVAL 4 HOUR, instant)
                          WHEN '1d' THEN date_trunc('day', instant)
                          WHEN '1w' THEN date_trunc('week', instant)
                          ELSE date_trunc('month', instant) END::TIMESTAMP AS tf_time,
           first("open" ORDER BY instant, "timestamp") AS "open", max(high) AS high, min(low) AS low,
           last("close" ORDER BY instant, "timestamp") AS "close", sum(volume) AS volume
    FROM timed
    GROUP BY ALL
)
SELECT *, ("close" - lag("close") OVER series) / nullif(lag("close") OVER series, 0) AS pct_change
FROM bars
WINDOW series AS (PARTITION BY timeframe, symbol, exchange ORDER BY tf_time)
