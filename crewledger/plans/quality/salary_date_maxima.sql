SELECT emp_no, max_from_date, max_to_date, count(*) AS history_rows,
    count(*) FILTER (from_date = max_from_date AND to_date = max_to_date) AS rows_at_both
FROM (
    SELECT *, max(from_date) OVER history AS max_from_date, max(to_date) OVER history AS max_to_date
    FROM salaries
    WINDOW history AS (PARTITION BY emp_no)
)
GROUP BY ALL
