SELECT * FROM ${fact_mark}
