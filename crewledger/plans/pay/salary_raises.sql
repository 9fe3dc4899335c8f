WITH steps AS (
    SELECT emp_no, from_date, max(salary) AS salary
    FROM salaries
    WHERE from_date IS NOT NULL AND salary IS NOT NULL
    GROUP BY ALL
)
SELECT step.*, earlier.salary AS previous_salary, (step.from_date - earlier.from_date)::INTEGER AS days_since,
    100 * (step.salary::DOUBLE - earlier.salary) / nullif(abs(earlier.salary::DOUBLE), 0) AS pct_change,
    100 * abs((step.salary::DOUBLE - earlier.salary) / nullif((step.salary::DOUBLE + earlier.salary) / 2, 0))
        AS pct_diff
FROM steps AS step
ASOF JOIN steps AS earlier ON step.emp_no = earlier.emp_no AND step.from_date > earlier.from_date
