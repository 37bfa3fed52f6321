WITH minutes AS (
    SELECT m.*, v."close" IS NOT NULL AS is_valid
    FROM ${present_minutes} m LEFT JOIN ${valid_bronze} v
      ON (v.symbol, v.exchange, v."timestamp", v."interval") = (m.symbol, m.exchange, m.ms, '1m')
), days AS (
    SELECT symbol, exchange, min(ms) AS first_ms, max(ms) AS last_ms,
           unnest(generate_series(min(ms) // 86400000, max(ms) // 86400000)) * 86400000 AS midnight
    FROM minutes
    GROUP BY symbol, exchange
)
SELECT d.symbol, d.exchange, epoch_ms(midnight)::DATE AS "day",
       (least(last_ms, midnight + 86340000) - greatest(first_ms, midnight)) // 60000 + 1 AS expected,
       count(ms) AS present, count(*) FILTER (is_valid) AS "valid", "valid" / expected AS completeness
FROM days d LEFT JOIN minutes m
  ON m.symbol = d.symbol AND m.exchange = d.exchange AND ms - ms % 86400000 = midnight
GROUP BY d.symbol, d.exchange, midnight, first_ms, last_ms
