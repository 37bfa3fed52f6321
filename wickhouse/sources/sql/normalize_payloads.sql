SELECT * FROM ${decoded_entries}
