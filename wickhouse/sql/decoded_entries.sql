SELECT * EXCLUDE (received_ms, reason) REPLACE (
    if(isfinite("open"), "open", NULL) AS "open", if(isfinite(high), high, NULL) AS high,
    if(isfinite(low), low, NULL) AS low, if(isfinite("close"), "close", NULL) AS "close",
    if(isfinite(volume), volume, NULL) AS volume
)
FROM ${judged_entries}
