SELECT symbol, exchange, "timestamp", "session", sum(volume) OVER today AS day_volume,
       sum(traded) OVER today / nullif(day_volume, 0) AS day_vwap,
       sum(traded) OVER this_session / nullif(sum(volume) OVER this_session, 0) AS session_vwap
FROM (SELECT *, (high + low + "close") / 3 * volume AS traded FROM ${clean_minutes})
WINDOW today AS (PARTITION BY symbol, exchange, "day" ORDER BY ms),
       this_session AS (PARTITION BY symbol, exchange, "day", "session" ORDER BY ms)
