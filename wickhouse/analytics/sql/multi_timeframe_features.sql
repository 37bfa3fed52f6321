WITH minutes AS ${clean_minutes}, closes AS (
    SELECT symbol, exchange, span, ms - ms % span + span AS end_ms, arg_max("close", ms) AS "close"
    FROM (SELECT *, unnest([3600000, 14400000, 86400000]) AS span FROM minutes)
    GROUP BY ALL
), bars AS (
    SELECT *, ("close" - lag("close") OVER series) / lag("close") OVER series AS pct_change
    FROM closes
    WINDOW series AS (PARTITION BY symbol, exchange, span ORDER BY end_ms)
)
SELECT m.symbol, m.exchange, m."timestamp", m."close",
       h."close" AS close_1h, h.pct_change AS pct_change_1h,
       f."close" AS close_4h, f.pct_change AS pct_change_4h,
       d."close" AS close_1d, d.pct_change AS pct_change_1d
FROM minutes m
ASOF LEFT JOIN (SELECT * FROM bars WHERE span = 3600000) h
  ON h.symbol = m.symbol AND h.exchange = m.exchange AND m.ms >= h.end_ms
ASOF LEFT JOIN (SELECT * FROM bars WHERE span = 14400000) f
  ON f.symbol = m.symbol AND f.exchange = m.exchange AND m.ms >= f.end_ms
ASOF LEFT JOIN (SELECT * FROM bars WHERE span = 86400000) d
  ON d.symbol = m.symbol AND d.exchange = m.exchange AND m.ms >= d.end_ms
