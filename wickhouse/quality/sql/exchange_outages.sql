WITH up AS (SELECT DISTINCT '' AS symbol, exchange, ms FROM ${present_minutes}),
     minutes AS (SELECT * FROM up)
SELECT exchange, gap_start AS outage_start, gap_end AS outage_end, missing AS "minutes",
       (SELECT count(DISTINCT ms) FROM up
        WHERE up.exchange <> outage.exchange AND ms BETWEEN gap_start AND gap_end) AS minutes_others_up
FROM ${gaps_of_minutes} outage
WHERE missing >= 15
