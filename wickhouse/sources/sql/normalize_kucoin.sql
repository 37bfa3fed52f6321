SELECT * FROM ${decoded_entries} WHERE exchange = 'kucoin'
