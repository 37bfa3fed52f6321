WITH placed AS (
    SELECT symbol, exchange, "timestamp",
           floor(if("timestamp" > 10000000000, "timestamp" / 60000, "timestamp" / 60))::BIGINT * 60000 AS grid_ms
    FROM raw_ohlc
    WHERE "interval" = '1m'
)
SELECT *,
       first("timestamp") OVER (
           PARTITION BY symbol, exchange, grid_ms ORDER BY "timestamp" <> grid_ms, "timestamp"
       ) AS kept_timestamp,
       if(kept_timestamp = "timestamp", 'move', 'drop') AS "action"
FROM placed
QUALIFY "timestamp" <> grid_ms
