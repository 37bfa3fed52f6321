SELECT symbol, exchange, "timestamp", "close", median("close") OVER around AS median_close,
       ("close" - median_close) / median_close AS deviation, count(*) OVER around AS nearby
FROM ${clean_minutes}
WINDOW around AS (
    PARTITION BY symbol, exchange ORDER BY ms RANGE BETWEEN 600000 PRECEDING AND 600000 FOLLOWING)
QUALIFY nearby >= 3 AND abs(deviation) > 0.05
