SELECT * FROM ${decoded_entries} WHERE exchange = 'binance'
