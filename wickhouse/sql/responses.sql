-- Each distinct response with its list of entries, which is null if it cannot be read.
WITH parsed AS (
    SELECT *, try_cast(body AS JSON) AS document FROM (SELECT DISTINCT * FROM payloads)
), unwrapped AS (
    SELECT *, CASE WHEN exchange = 'binance' THEN document
                   WHEN exchange = 'kucoin' AND (document -> '$.code')::VARCHAR = '"200000"'
                   THEN document -> '$.data' END AS list
    FROM parsed
)
SELECT batch_id, exchange, symbol, received_ms,
       CASE WHEN json_type(list) = 'ARRAY' AND list_has_all(['ARRAY'], json_type(list, '$[*]'))
            THEN json_extract(list, '$[*]') END AS entries
FROM unwrapped
