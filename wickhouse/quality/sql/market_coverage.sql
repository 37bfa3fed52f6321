WITH series AS (
    SELECT symbol, exchange, bool_or(is_listed) AS is_listed, count("timestamp") AS candles,
           max(epoch_ms(if("timestamp" > 10000000000, "timestamp", "timestamp" * 1000))) AS last_time,
           [upper(regexp_replace(x, '[\s_/-]', '', 'g')) FOR x IN [symbol, exchange]] AS plain
    FROM (
        SELECT symbol, exchange, "timestamp", false AS is_listed FROM raw_ohlc
        UNION ALL SELECT symbol, exchange, NULL, true FROM markets
    )
    GROUP BY symbol, exchange
), matched AS (
    SELECT *, min([symbol, exchange]) FILTER (is_listed) OVER (PARTITION BY plain) AS listing FROM series
)
SELECT symbol, exchange,
       CASE WHEN candles = 0 THEN 'missing' WHEN is_listed THEN 'collected'
            WHEN listing IS NOT NULL THEN 'misspelled' ELSE 'unlisted' END AS status,
       candles, last_time, if(is_listed, NULL, listing[1]) AS listed_symbol,
       if(is_listed, NULL, listing[2]) AS listed_exchange
FROM matched
