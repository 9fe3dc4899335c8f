SELECT file_name, line_no, raw_line, reason FROM {{judged_statement_lines}} WHERE reason IS NOT NULL
