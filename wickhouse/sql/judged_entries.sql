-- Each entry as a candle with the first rule that it breaks.
WITH offers AS (
    SELECT batch_id, pos, received_ms,
           t * if(is_kucoin, 1000, 1) AS "timestamp",
           n[2] AS "open", if(is_kucoin, n[4], n[3]) AS high, if(is_kucoin, n[5], n[4]) AS low,
           if(is_kucoin, n[3], n[5]) AS "close", n[6] AS volume, symbol, '1m' AS "interval", exchange
    FROM (SELECT *, exchange = 'kucoin' AS is_kucoin FROM ${response_entries})
)
SELECT * REPLACE (try_cast("timestamp" AS BIGINT) AS "timestamp") FROM ${judged_offers}
