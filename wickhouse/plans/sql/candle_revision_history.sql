WITH deliveries AS (
    SELECT DISTINCT *, ["open", high, low, "close", volume] AS numbers
    FROM ${judged_feed}
    WHERE reason IS NULL OR reason IN ('off_grid', 'unclosed')
), starts AS (
    SELECT * FROM deliveries
    QUALIFY numbers IS DISTINCT FROM lag(numbers) OVER (
        PARTITION BY "timestamp", symbol, "interval", exchange ORDER BY arrival_id)
)
SELECT "timestamp", "open", high, low, "close", volume, symbol, "interval", exchange,
       (row_number() OVER candle)::INTEGER AS "version", received_ms AS known_from_ms,
       lead(received_ms) OVER candle AS known_to_ms, known_to_ms IS NULL AS is_current
FROM starts
WINDOW candle AS (PARTITION BY "timestamp", symbol, "interval", exchange ORDER BY arrival_id)
