SELECT * FROM ${conformed_exports}
