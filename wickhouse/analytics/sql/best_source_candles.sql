WITH minutes AS ${clean_minutes}, ranks AS (
    SELECT symbol, exchange, "day",
           row_number() OVER (PARTITION BY symbol, "day" ORDER BY count(*) DESC, exchange) AS place
    FROM minutes
    GROUP BY symbol, exchange, "day"
)
SELECT symbol, "timestamp", exchange, "open", high, low, "close", volume, place::INTEGER AS source_rank
FROM minutes JOIN ranks USING (symbol, exchange, "day")
QUALIFY place = min(place) OVER (PARTITION BY symbol, ms)
