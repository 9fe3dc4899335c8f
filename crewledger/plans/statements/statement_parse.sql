SELECT * EXCLUDE (raw_line, fields, reason) FROM {{typed_statement_lines}}
