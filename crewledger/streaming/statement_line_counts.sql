SELECT file_name, count(*) FILTER (reason IS NULL) AS valid_lines, count(reason) AS invalid_lines,
    max(input_src_dttm) FILTER (reason IS NULL) AS latest_entry
FROM {{typed_statement_lines}}
GROUP BY file_name
