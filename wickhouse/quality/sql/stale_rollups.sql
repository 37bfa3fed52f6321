SELECT timeframe, symbol, exchange, tf_time,
       CASE WHEN s."close" IS NULL THEN 'missing'
            WHEN f."close" IS NULL THEN 'orphaned'
            WHEN [f."open", f.high, f.low, f."close"] <> [s."open", s.high, s.low, s."close"]
                 OR if(isfinite(f.volume) AND isfinite(s.volume),
                       abs(f.volume - s.volume) > 1e-9 * greatest(abs(f.volume), abs(s.volume)),
                       f.volume <> s.volume) THEN 'changed' END AS status,
       f."open", f.high, f.low, f."close", f.volume, s."close" AS stored_close, s.volume AS stored_volume
FROM ${silver_gold} f
FULL JOIN (SELECT *, epoch_ms(start_ms) AS tf_time FROM stored_bars) s
     USING (timeframe, symbol, exchange, tf_time)
WHERE status IS NOT NULL
