WITH minutes AS ${clean_minutes}, days AS (
    SELECT symbol, exchange, "day", max(high) FILTER ("hour" <= 7) AS asia_high,
           min(low) FILTER ("hour" <= 7) AS asia_low, arg_max("close", ms) AS last_close
    FROM minutes
    GROUP BY ALL
), breaks AS (
    SELECT symbol, exchange, "day", if("close" > asia_high, 'up', 'down') AS direction, ms, "session"
    FROM minutes JOIN days USING (symbol, exchange, "day")
    WHERE "hour" >= 8 AND "close" NOT BETWEEN asia_low AND asia_high
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange, "day" ORDER BY ms) = 1
)
SELECT symbol, exchange, "day", asia_high, asia_low, coalesce(direction, 'none') AS direction,
       ms AS break_ms, "session" AS break_session,
       CASE direction WHEN 'up' THEN last_close > asia_high WHEN 'down' THEN last_close < asia_low END AS held
FROM days LEFT JOIN breaks USING (symbol, exchange, "day")
WHERE asia_high IS NOT NULL
