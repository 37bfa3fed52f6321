WITH minutes AS ${present_minutes}
SELECT * FROM ${gaps_of_minutes}
