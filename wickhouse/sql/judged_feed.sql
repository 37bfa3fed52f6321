WITH offers AS (SELECT * FROM candle_feed)
SELECT * FROM ${judged_offers}
