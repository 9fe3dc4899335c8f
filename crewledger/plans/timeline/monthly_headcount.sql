WITH grid AS (
    SELECT dept_no, unnest(generate_series(DATE '1995-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT DISTINCT dept_no FROM dept_emp WHERE dept_no IS NOT NULL)
), counts AS (
    SELECT grid.dept_no, month_start, count(DISTINCT emp_no) AS headcount
    FROM grid
    LEFT JOIN dept_emp ON dept_emp.dept_no = grid.dept_no AND from_date <= month_start AND month_start < to_date
    GROUP BY ALL
)
SELECT *, headcount - lag(headcount) OVER (PARTITION BY dept_no ORDER BY month_start) AS net_change FROM counts
