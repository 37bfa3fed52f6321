WITH latest AS (
    SELECT * FROM ${accepted_minutes}
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange, ms ORDER BY arrival_id DESC) = 1
), bars AS (
    SELECT symbol, exchange, epoch_ms(ms)::DATE::TIMESTAMP AS tf_time, arg_min("open", ms) AS "open",
           max(high) AS high, min(low) AS low, arg_max("close", ms) AS "close", sum(volume) AS volume
    FROM latest
    GROUP BY ALL
)
SELECT *, ("close" - lag("close") OVER series) / nullif(lag("close") OVER series, 0) AS pct_change
FROM bars
WINDOW series AS (PARTITION BY symbol, exchange ORDER BY tf_time)
