WITH outcomes AS (
    SELECT exchange, epoch_ms(received_ms)::DATE AS load_date, CASE
        WHEN reason IS NOT NULL THEN 'rejected'
        WHEN bronze."close" IS NOT NULL THEN 'already_stored'
        WHEN row_number() OVER (
            PARTITION BY "timestamp", symbol, "interval", exchange, reason ORDER BY arrival_id) = 1
        THEN 'inserted'
        ELSE 'duplicate' END AS outcome
    FROM ${judged_feed} LEFT JOIN raw_ohlc bronze USING ("timestamp", symbol, "interval", exchange)
)
SELECT exchange, load_date, count(*) AS offered,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'already_stored') AS already_stored,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'duplicate') AS duplicates
FROM outcomes
GROUP BY ALL
