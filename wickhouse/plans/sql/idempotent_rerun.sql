WITH candles AS ${landed_candles}, stored AS (
    SELECT unnest(['bronze', 'fact']) AS layer FROM candles
    UNION ALL SELECT 'dim_time' FROM candles GROUP BY "timestamp"
    UNION ALL SELECT timeframe FROM ${gold_of_candles}
)
SELECT layer, count(stored.layer) AS row_count, 0::BIGINT AS rows_added, 0::BIGINT AS rows_removed
FROM (SELECT unnest(['bronze', 'fact', 'dim_time', '1h', '4h', '1d', '1w', '1mth']) AS layer)
LEFT JOIN stored USING (layer)
GROUP BY layer
