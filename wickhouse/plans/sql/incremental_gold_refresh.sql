WITH candles AS (
    SELECT *, false AS is_new
    FROM fact_candles
    WHERE "interval" = '1m' AND isfinite(high) AND isfinite(volume) AND least(low, volume) >= 0
      AND "open" BETWEEN low AND high AND "close" BETWEEN low AND high
    UNION ALL
    SELECT *, true
    FROM ${valid_bronze} ANTI JOIN fact_candles USING ("timestamp", symbol, "interval", exchange)
    WHERE "interval" = '1m'
), days AS (
    SELECT symbol, exchange,
           epoch_ms(if("timestamp" > 10000000000, "timestamp", "timestamp" * 1000))::DATE::TIMESTAMP AS tf_time,
           bool_or(is_new) AS any_new, bool_and(is_new) AS all_new
    FROM candles
    GROUP BY ALL
)
SELECT gold.* EXCLUDE (timeframe), CASE
    WHEN all_new THEN 'insert'
    WHEN any_new THEN 'update'
    WHEN lag(any_new) OVER (PARTITION BY symbol, exchange ORDER BY tf_time) THEN 'return_only'
END AS "action"
FROM ${gold_of_candles} gold JOIN days USING (symbol, exchange, tf_time)
WHERE timeframe = '1d'
QUALIFY "action" IS NOT NULL
