SELECT symbol, "interval", exchange, candles, bronze_mark, fact_mark,
       ${fact_mark} AS global_fact_mark,
       max(bronze_mark) OVER (PARTITION BY "interval") - bronze_mark AS behind
FROM (
    SELECT symbol, "interval", exchange, count(*) AS candles, max("timestamp") AS bronze_mark
    FROM raw_ohlc GROUP BY ALL
) LEFT JOIN (
    SELECT symbol, "interval", exchange, max("timestamp") AS fact_mark FROM fact_candles GROUP BY ALL
) USING (symbol, "interval", exchange)
