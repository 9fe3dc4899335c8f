WITH turns AS (
    SELECT *, (present, dept_no, title, salary) AS state
    FROM {{states_on_turning_days}}
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY emp_no ORDER BY day)
)
SELECT emp_no, dept_no, title, salary, day AS from_date, lead(day) OVER (PARTITION BY emp_no ORDER BY day) AS to_date
FROM turns
QUALIFY present
