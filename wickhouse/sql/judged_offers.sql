-- Each row of a relation named offers with the first rule that it breaks.
SELECT *, CASE
    WHEN "timestamp" IS NULL OR "open" + high + low + "close" + volume IS NULL
         OR symbol || "interval" || exchange IS NULL THEN 'missing_field'
    WHEN NOT (isfinite("open") AND isfinite(high) AND isfinite(low) AND isfinite("close")
              AND isfinite(volume)) THEN 'non_finite'
    WHEN least("open", high, low, "close", volume) < 0 THEN 'negative_value'
    WHEN least("open", "close") < low OR greatest("open", "close") > high THEN 'bad_range'
    WHEN "interval" = '1m' AND "timestamp" % 60000 <> 0 THEN 'off_grid'
    WHEN "interval" = '1m' AND "timestamp" > received_ms - 60000 THEN 'unclosed'
END AS reason
FROM offers
