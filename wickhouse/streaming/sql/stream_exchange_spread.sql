WITH counted AS ${first_minutes}
SELECT symbol, "timestamp", b."close" AS binance_close, k."close" AS kucoin_close,
       (k."close" - b."close") / nullif(b."close", 0) AS spread,
       greatest(b.received_ms, k.received_ms) AS matched_ms
FROM counted b JOIN counted k USING (symbol, "timestamp")
WHERE b.exchange = 'binance' AND k.exchange = 'kucoin'
