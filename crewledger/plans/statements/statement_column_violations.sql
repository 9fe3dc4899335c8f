WITH lines AS (
    SELECT * FROM {{typed_statement_lines}} WHERE field_count = 10
), declared(place, column_name, required, max_length) AS (
    VALUES (1, 'key_primary', true, NULL), (2, 'key_second_01', false, 50), (3, 'key_second_02', false, 50),
        (4, 'xls_row_seq', true, NULL), (5, 'sql_statement', true, 320), (6, 'sql_source', true, 50),
        (7, 'chapter', true, NULL), (8, 'sql_statement_root', true, 57), (9, 'input_src', true, 50),
        (10, 'input_src_dttm', true, NULL)
)
SELECT column_name, 'not_null' AS rule_name, (SELECT count(*) FROM lines WHERE fields[place] IS NULL) AS violations
FROM declared WHERE required
UNION ALL
SELECT column_name, 'max_length', (SELECT count(*) FROM lines WHERE length(fields[place]) > max_length)
FROM declared WHERE max_length IS NOT NULL
UNION ALL
SELECT column_name, 'type', (
    SELECT count(*) FROM lines
    WHERE fields[place] IS NOT NULL AND CASE place
        WHEN 1 THEN key_primary IS NULL WHEN 4 THEN xls_row_seq IS NULL WHEN 7 THEN chapter IS NULL
        ELSE input_src_dttm IS NULL
    END
)
FROM declared WHERE max_length IS NULL
