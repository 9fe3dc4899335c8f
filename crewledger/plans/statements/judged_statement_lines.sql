-- The typed lines, with a reason also for those whose key an earlier loaded line has.
WITH RECURSIVE lines AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS turn FROM {{typed_statement_lines}}
), contested AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY turn) AS step, *
    FROM (
        SELECT turn, key_primary, xls_row_seq
        FROM lines
        WHERE reason IS NULL
        QUALIFY count(*) OVER (PARTITION BY key_primary) > 1 OR count(*) OVER (PARTITION BY xls_row_seq) > 1
    )
), verdicts(step, turn, refusal, primaries, uniques) AS (
    -- Goes through the lines that share a key one at a time, carrying the keys taken so far.
    SELECT 0::BIGINT, 0::BIGINT, NULL::VARCHAR, []::BIGINT[], []::BIGINT[]
    UNION ALL
    SELECT step, turn, refusal,
        if(refusal IS NULL, list_append(primaries, key_primary), primaries),
        if(refusal IS NULL, list_append(uniques, xls_row_seq), uniques)
    FROM (
        SELECT contested.*, primaries, uniques, CASE
            WHEN list_contains(primaries, key_primary) THEN 'duplicate_primary'
            WHEN list_contains(uniques, xls_row_seq) THEN 'duplicate_unique'
        END AS refusal
        FROM verdicts JOIN contested ON contested.step = verdicts.step + 1
    )
)
SELECT lines.* EXCLUDE (turn, fields, field_count) REPLACE (coalesce(reason, refusal) AS reason)
FROM lines LEFT JOIN verdicts ON verdicts.turn = lines.turn
