-- Counts the periods open after each day on which one starts or ends; a spell ends where none is.
WITH moves AS (
    SELECT emp_no, unnest([from_date, to_date]) AS day, unnest([1, -1]) AS change
    FROM salaries
    WHERE from_date < to_date
), days AS (
    SELECT emp_no, day, count(*) FILTER (change = 1) AS started,
        sum(sum(change)) OVER (PARTITION BY emp_no ORDER BY day) = 0 AS closes
    FROM moves
    GROUP BY emp_no, day
), numbered AS (
    SELECT *, (1 + sum(closes::INTEGER) OVER (PARTITION BY emp_no ORDER BY day) - closes::INTEGER)::INTEGER AS spell_no
    FROM days
)
SELECT emp_no, spell_no, min(day) AS spell_from, max(day) AS spell_to, sum(started)::BIGINT AS period_rows
FROM numbered
GROUP BY ALL
