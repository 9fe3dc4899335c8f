-- The highest salary among each employee's rows that hold both their greatest start and their greatest end.
SELECT emp_no, max(salary) AS salary, from_date, to_date
FROM (
    SELECT *
    FROM salaries
    WINDOW history AS (PARTITION BY emp_no)
    QUALIFY from_date = max(from_date) OVER history AND to_date = max(to_date) OVER history
)
GROUP BY emp_no, from_date, to_date
