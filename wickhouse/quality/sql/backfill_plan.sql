WITH RECURSIVE minutes AS ${present_minutes}, gaps AS ${gaps_of_minutes}, requests AS (
    SELECT symbol, exchange, 1::BIGINT AS request_no, min(gap_start) AS start_ms
    FROM gaps
    GROUP BY symbol, exchange
    UNION ALL
    SELECT symbol, exchange, request_no + 1, greatest(min(gap_start), start_ms + 60000000)
    FROM requests JOIN gaps USING (symbol, exchange)
    WHERE gap_end >= start_ms + 60000000
    GROUP BY symbol, exchange, request_no, start_ms
)
SELECT symbol, exchange, request_no, start_ms, max(last_ms) AS end_ms,
       sum((last_ms - greatest(gap_start, start_ms)) // 60000 + 1)::BIGINT AS missing
FROM (
    SELECT *, least(gap_end, start_ms + 999 * 60000) AS last_ms
    FROM requests JOIN gaps USING (symbol, exchange)
    WHERE gap_end >= start_ms AND gap_start < start_ms + 60000000
)
GROUP BY ALL
