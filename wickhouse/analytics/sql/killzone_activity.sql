WITH marked AS (
    SELECT *, sum(volume) OVER (PARTITION BY symbol, exchange) AS series_volume,
           row_number() OVER (PARTITION BY symbol, exchange, "day" ORDER BY high DESC, ms) = 1 AS sets_high,
           row_number() OVER (PARTITION BY symbol, exchange, "day" ORDER BY low, ms) = 1 AS sets_low
    FROM ${clean_minutes}
), zones ("zone", first_hour, last_hour) AS (
    VALUES ('london_killzone', 7, 9), ('ny_killzone', 12, 14), ('london_ny_overlap', 13, 15),
           ('outside', 0, 6), ('outside', 10, 11), ('outside', 16, 23)
)
SELECT symbol, exchange, "zone", count(*) AS candles, sum(volume) AS volume,
       sum(volume) / nullif(max(series_volume), 0) AS volume_share,
       avg((high - low) / "open") AS mean_range,
       count(*) FILTER (sets_high) AS day_highs, count(*) FILTER (sets_low) AS day_lows
FROM marked JOIN zones ON "hour" BETWEEN first_hour AND last_hour
GROUP BY symbol, exchange, "zone"
