WITH diverging AS (
    SELECT symbol, ms, (max("close") - min("close")) / min("close") AS spread,
           first(exchange ORDER BY "close" DESC, exchange) AS highest,
           first(exchange ORDER BY "close", exchange) AS lowest,
           ms - lag(ms) OVER (PARTITION BY symbol ORDER BY ms) > 300000 AS opens_episode
    FROM ${clean_minutes}
    GROUP BY symbol, ms
    HAVING spread > 0.005
)
SELECT symbol, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS "minutes", max(spread) AS peak_spread,
       first(ms ORDER BY spread DESC, ms) AS peak_ms,
       first(highest ORDER BY spread DESC, ms) AS high_exchange,
       first(lowest ORDER BY spread DESC, ms) AS low_exchange
FROM (
    SELECT *, count(*) FILTER (opens_episode) OVER (PARTITION BY symbol ORDER BY ms) AS episode FROM diverging
)
GROUP BY symbol, episode
