-- Each entry with its time t and its fields as numbers n, in the exchange's order.
SELECT *,
       if(regexp_full_match(fields[1], '[+-]?\d+'), try_cast(fields[1] AS HUGEINT), NULL) AS t,
       [if(regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity'),
           try_cast(f AS DOUBLE), NULL) FOR f IN fields] AS n
FROM (
    SELECT batch_id, (generate_subscripts(entries, 1) - 1)::INTEGER AS pos, exchange, symbol,
           received_ms, json_extract_string(unnest(entries), '$[*]') AS fields
    FROM ${responses}
)
