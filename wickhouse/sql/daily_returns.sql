SELECT *, ("close" - lag("close") OVER series) / lag("close") OVER series AS pct_change
FROM ${daily_closes}
WINDOW series AS (PARTITION BY symbol, exchange ORDER BY "day")
QUALIFY pct_change IS NOT NULL
