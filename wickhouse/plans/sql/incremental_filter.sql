SELECT * FROM ${minutes_above_mark}
