SELECT *, "timestamp" AS ms FROM ${judged_feed} WHERE reason IS NULL AND "interval" = '1m'
