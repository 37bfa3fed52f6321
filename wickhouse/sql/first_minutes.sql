SELECT * FROM ${accepted_minutes}
QUALIFY row_number() OVER (PARTITION BY symbol, exchange, ms ORDER BY arrival_id) = 1
