-- Cuts each employee's time at every new year and at both ends of every post, and charges stretch by stretch.
WITH cuts AS (
    SELECT emp_no, unnest([from_date, to_date]) AS day FROM dept_emp
    UNION
    SELECT emp_no, make_date(unnest(range(1995, 2026)), 1, 1) FROM (SELECT DISTINCT emp_no FROM salaries)
), stretches AS (
    SELECT emp_no, day, lead(day) OVER (PARTITION BY emp_no ORDER BY day) AS next_day
    FROM cuts
    WHERE day BETWEEN '1995-01-01' AND '2025-01-01'
), placed AS (
    SELECT DISTINCT ON (stretches.emp_no, day) stretches.*, dept_no
    FROM stretches LEFT JOIN dept_emp ON dept_emp.emp_no = stretches.emp_no AND from_date <= day AND day < to_date
    ORDER BY stretches.emp_no, day, from_date DESC, dept_no NULLS LAST
), charges AS (
    SELECT day, dept_no, salary, least(to_date, next_day) - greatest(from_date, day) AS days
    FROM placed JOIN (SELECT DISTINCT * FROM salaries) USING (emp_no)
    WHERE salary IS NOT NULL AND from_date < to_date AND from_date < next_day AND day < to_date
)
SELECT year(day)::INTEGER AS pay_year, dept_no, sum(days)::BIGINT AS paid_days, sum(salary * days) / 365 AS cost
FROM charges
GROUP BY ALL
