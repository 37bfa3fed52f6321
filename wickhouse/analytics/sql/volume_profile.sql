WITH placed AS (
    SELECT *, min(low) OVER series_day AS l, max(high) OVER series_day AS h,
           if(h > l, (low - l) / (h - l) * 24, 0) AS a, if(h > l, (high - l) / (h - l) * 24, 0) AS b
    FROM ${clean_minutes}
    WINDOW series_day AS (PARTITION BY symbol, exchange, "day")
), levels AS (
    SELECT symbol, exchange, "day", k::INTEGER AS level, l + (k + 0.5) * (h - l) / 24 AS mid_price,
           sum(volume * if(b > a, greatest(least(b, k + 1) - greatest(a, k), 0) / (b - a),
                           (least(floor(a), 23) = k)::DOUBLE)) AS volume
    FROM (SELECT *, unnest(range(if(h > l, 24, 1))) AS k FROM placed)
    GROUP BY ALL
)
SELECT *, volume > 0 AND volume >= 0.999999999 * max(volume) OVER (PARTITION BY symbol, exchange, "day") AS is_peak
FROM levels
