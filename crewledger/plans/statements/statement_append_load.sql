-- Loading the files in several runs gives the same verdicts as loading them at once.
SELECT file_name, count(line_no) AS records,
    count(line_no) FILTER (reason IS NULL) AS loaded,
    count(line_no) FILTER (reason LIKE 'duplicate%') AS skipped,
    count(line_no) FILTER (reason NOT LIKE 'duplicate%') AS invalid
FROM (SELECT DISTINCT file_name FROM statement_lines) LEFT JOIN {{judged_statement_lines}} USING (file_name)
GROUP BY file_name
