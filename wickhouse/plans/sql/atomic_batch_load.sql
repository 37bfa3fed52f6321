WITH batches AS (
    SELECT batch_id, count(DISTINCT arrival_id) AS offered,
           count(DISTINCT arrival_id) FILTER (reason = 'missing_field') AS incomplete
    FROM ${judged_feed}
    GROUP BY ALL
), winners AS (
    SELECT arg_min(batch_id, arrival_id) AS batch_id
    FROM candle_feed ANTI JOIN raw_ohlc USING ("timestamp", symbol, "interval", exchange)
    WHERE batch_id IN (SELECT batch_id FROM batches WHERE incomplete = 0)
    GROUP BY "timestamp", symbol, "interval", exchange
)
SELECT batch_id, if(incomplete > 0, 'failed', 'committed') AS status, offered, incomplete,
       (SELECT count(*) FROM winners WHERE winners.batch_id = batches.batch_id) AS inserted
FROM batches
