WITH minutes AS ${first_minutes}
SELECT * FROM ${gaps_of_minutes}
