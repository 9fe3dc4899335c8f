-- The decoded lines with their typed columns, and the first reason why each is invalid.
WITH shaped AS (
    SELECT *, [if(regexp_full_match(field, '[+-]?[0-9]+'), field, NULL) FOR field IN fields] AS integers,
        try_strptime(fields[10], '%Y-%m-%d %H:%M:%S') AS entered
    FROM {{decoded_statement_fields}}
), typed AS (
    SELECT file_name, line_no, raw_line, fields, field_count,
        try_cast(integers[1] AS BIGINT) AS key_primary, fields[2] AS key_second_01, fields[3] AS key_second_02,
        try_cast(integers[4] AS BIGINT) AS xls_row_seq, fields[5] AS sql_statement, fields[6] AS sql_source,
        try_cast(integers[7] AS INTEGER) AS chapter, fields[8] AS sql_statement_root, fields[9] AS input_src,
        if(year(entered) > 0 AND strftime(entered, '%Y-%m-%d %H:%M:%S') = fields[10], entered, NULL) AS input_src_dttm
    FROM shaped
)
SELECT *, CASE
    WHEN field_count <> 10 THEN 'field_count'
    WHEN fields[1] IS NULL OR list_count(fields[4:]) < 7 THEN 'null_value'
    WHEN key_primary IS NULL OR xls_row_seq IS NULL OR chapter IS NULL OR input_src_dttm IS NULL THEN 'bad_type'
    WHEN length(sql_statement) > 320 OR length(sql_statement_root) > 57
        OR greatest(length(key_second_01), length(key_second_02), length(sql_source), length(input_src)) > 50
        THEN 'too_long'
END AS reason
FROM typed
