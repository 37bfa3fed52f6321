WITH latest AS (
    SELECT * FROM ${accepted_minutes}
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange, ms ORDER BY arrival_id DESC) = 1
)
SELECT symbol, exchange, epoch_ms(ms)::DATE AS "day", count(*) AS candles,
       count(*) FILTER ([f."open", f.high, f.low, f."close", f.volume]
                        <> [l."open", l.high, l.low, l."close", l.volume]) AS revised,
       arg_max(f."close", ms) AS first_close, arg_max(l."close", ms) AS latest_close,
       sum(f.volume) AS first_volume, sum(l.volume) AS latest_volume
FROM ${first_minutes} f JOIN latest l USING (symbol, exchange, ms)
GROUP BY ALL
HAVING revised > 0
