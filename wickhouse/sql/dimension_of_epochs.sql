-- The dimension row of each row of a relation named epochs.
SELECT epoch, t AS utc_timestamp, t::DATE AS "date", year(t)::INTEGER AS "year",
       month(t)::INTEGER AS "month", day(t)::INTEGER AS "day", hour(t)::INTEGER AS "hour",
       minute(t)::INTEGER AS "minute", weekofyear(t)::INTEGER AS iso_week,
       (isodow(t) - 1)::INTEGER AS weekday, isodow(t) >= 6 AS is_weekend,
       CASE WHEN hour(t) <= 7 THEN 'ASIA' WHEN hour(t) <= 12 THEN 'LONDON'
            WHEN hour(t) <= 21 THEN 'NEW_YORK' ELSE 'OFF' END AS "session",
       hour(t) IN (7, 8, 9) AS is_london_killzone,
       hour(t) IN (12, 13, 14) AS is_ny_killzone,
       hour(t) IN (13, 14, 15) AS is_london_ny_overlap
FROM (SELECT epoch, epoch_ms(if(epoch > 10000000000, epoch, epoch * 1000)) AS t FROM epochs)
