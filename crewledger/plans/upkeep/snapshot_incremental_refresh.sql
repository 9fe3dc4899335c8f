-- A full rebuild from the changed history.
WITH at_maxima AS (
    SELECT *
    FROM {{salary_changes_merge}}
    WINDOW history AS (PARTITION BY emp_no)
    QUALIFY from_date = max(from_date) OVER history AND to_date = max(to_date) OVER history
), pay AS (
    SELECT emp_no, max(salary) AS salary, from_date, to_date FROM at_maxima GROUP BY ALL
)
SELECT emp_no, dept_no, pay.salary, from_date AS salary_from_date, to_date AS salary_to_date,
    pay.salary IS DISTINCT FROM was.salary OR from_date IS DISTINCT FROM was.salary_from_date
        OR to_date IS DISTINCT FROM was.salary_to_date AS changed
FROM {{employee_snapshot}} AS was LEFT JOIN pay USING (emp_no)
