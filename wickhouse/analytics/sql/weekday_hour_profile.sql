SELECT symbol, exchange, coalesce(d, -1) AS weekday, coalesce(h, -1) AS "hour", count(*) AS candles,
       avg(volume) AS mean_volume, median(volume) AS median_volume,
       avg((high - low) / "open") AS mean_range, avg(("close" > "open")::INTEGER) AS up_share
FROM (SELECT *, (isodow("day") - 1)::INTEGER AS d, "hour" AS h FROM ${clean_minutes})
GROUP BY symbol, exchange, CUBE (d, h)
