WITH epochs AS (SELECT "timestamp" AS epoch FROM raw_ohlc UNION SELECT epoch FROM dim_epochs)
SELECT epoch, utc_timestamp, "session",
       is_new AND is_london_killzone AS is_london_killzone,
       is_new AND is_ny_killzone AS is_ny_killzone,
       is_new AND is_london_ny_overlap AS is_london_ny_overlap
FROM (SELECT *, epoch NOT IN (SELECT epoch FROM dim_epochs) AS is_new FROM ${dimension_of_epochs})
