WITH bars AS ${hourly_bars}, grid AS (
    SELECT symbol, exchange, unnest(generate_series(min(tf_time), max(tf_time), INTERVAL 1 HOUR)) AS slot
    FROM bars
    GROUP BY symbol, exchange
)
SELECT g.symbol, g.exchange, slot AS tf_time,
       if(slot = b.tf_time, "open", "close") AS "open", if(slot = b.tf_time, high, "close") AS high,
       if(slot = b.tf_time, low, "close") AS low, "close", if(slot = b.tf_time, volume, 0) AS volume,
       date_diff('hour', b.tf_time, slot) AS hours_stale
FROM grid g ASOF JOIN bars b ON b.symbol = g.symbol AND b.exchange = g.exchange AND slot >= b.tf_time
