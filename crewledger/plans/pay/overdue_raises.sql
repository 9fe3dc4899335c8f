WITH rises AS (
    SELECT emp_no, from_date FROM {{salary_raises}} WHERE salary > previous_salary
    UNION ALL
    SELECT emp_no, min(from_date) FROM salaries WHERE salary IS NOT NULL GROUP BY emp_no
)
SELECT emp_no, dept_no, salary, max(from_date) AS waiting_since, (day - max(from_date))::INTEGER AS days_waiting
FROM {{states_on_days}} JOIN rises USING (emp_no)
WHERE day = '2024-12-31' AND from_date <= day AND salary IS NOT NULL
GROUP BY emp_no, dept_no, salary, day
HAVING days_waiting > 455
