SELECT symbol, exchange, tf_time, "close",
       if(count(*) OVER last_20 = 20, avg("close") OVER last_20, NULL) AS sma_20,
       if(count(*) OVER last_50 = 50, avg("close") OVER last_50, NULL) AS sma_50,
       sma_20 + 2 * stddev_pop("close") OVER last_20 AS upper_band,
       sma_20 - 2 * stddev_pop("close") OVER last_20 AS lower_band,
       if(sma_20 IS NULL, NULL, volume / nullif(avg(volume) OVER last_20, 0)) AS relative_volume
FROM ${hourly_bars}
WINDOW last_20 AS (PARTITION BY symbol, exchange ORDER BY tf_time ROWS 19 PRECEDING),
       last_50 AS (PARTITION BY symbol, exchange ORDER BY tf_time ROWS 49 PRECEDING)
