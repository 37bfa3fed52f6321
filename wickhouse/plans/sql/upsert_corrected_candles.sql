WITH latest AS (
    SELECT "timestamp", "open", high, low, "close", volume, symbol, "interval", exchange
    FROM ${judged_feed}
    WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY "timestamp", symbol, "interval", exchange ORDER BY arrival_id DESC) = 1
)
SELECT l.*, if(s."close" IS NULL, 'insert', 'update') AS "action",
       s."close" AS old_close, s.volume AS old_volume
FROM latest l LEFT JOIN raw_ohlc s USING ("timestamp", symbol, "interval", exchange)
WHERE [l."open", l.high, l.low, l."close", l.volume]
      IS DISTINCT FROM [s."open", s.high, s.low, s."close", s.volume]
