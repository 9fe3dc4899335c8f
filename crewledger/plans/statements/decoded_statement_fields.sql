-- Each line but the headers, with its ten decoded fields as a list; null if it has another number of fields.
WITH pieces AS (
    SELECT *, string_split(if(ends_with(raw_line, chr(13)), raw_line[:-2], raw_line), chr(9)) AS pieces
    FROM statement_lines
    WHERE line_no <> 1
)
SELECT file_name, line_no, raw_line, len(pieces)::INTEGER AS field_count,
    CASE WHEN len(pieces) = 10 THEN [
        CASE WHEN piece = '\N' THEN NULL WHEN piece = '' THEN '' ELSE array_to_string([
            CASE token
                WHEN '\t' THEN chr(9) WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13)
                WHEN '\0' THEN chr(0) WHEN '\b' THEN chr(8) WHEN '\Z' THEN chr(26)
                ELSE if(starts_with(token, '\'), token[-1], token)
            END
            FOR token IN regexp_extract_all(piece, '(?s)\\.?|[^\\]+')
        ], '') END
        FOR piece IN pieces
    ] END AS fields
FROM pieces
