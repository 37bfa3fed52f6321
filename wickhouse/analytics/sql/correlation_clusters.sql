WITH RECURSIVE arcs AS (
    SELECT exchange, unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS partner
    FROM ${pair_correlations}
    WHERE correlation >= 0.7
), reached AS (
    SELECT exchange, symbol AS origin, symbol FROM ${clean_minutes}
    UNION
    SELECT exchange, origin, partner FROM reached JOIN arcs USING (exchange, symbol)
)
SELECT exchange, origin AS symbol, min(r.symbol) AS "cluster", count(*) AS cluster_size,
       (SELECT count(*) FROM arcs WHERE arcs.exchange = r.exchange AND arcs.symbol = origin) AS links
FROM reached r
GROUP BY exchange, origin
