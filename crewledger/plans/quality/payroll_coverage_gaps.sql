-- Looks up both histories on every day on which either starts or ends a period.
WITH days AS (
    SELECT emp_no, unnest([from_date, to_date]) AS day FROM dept_emp WHERE from_date < to_date
    UNION
    SELECT emp_no, unnest([from_date, to_date]) FROM salaries WHERE from_date < to_date
), states AS (
    SELECT *,
        EXISTS (FROM dept_emp WHERE emp_no = days.emp_no AND from_date <= day AND day < to_date) AS in_post,
        EXISTS (FROM salaries WHERE emp_no = days.emp_no AND from_date <= day AND day < to_date) AS paid
    FROM days
), turns AS (
    SELECT emp_no, day,
        CASE WHEN paid > in_post THEN 'paid_without_post' WHEN in_post > paid THEN 'unpaid_post' END AS problem
    FROM states
    QUALIFY problem IS DISTINCT FROM lag(problem) OVER (PARTITION BY emp_no ORDER BY day)
)
SELECT emp_no, problem, day AS from_date, lead(day) OVER (PARTITION BY emp_no ORDER BY day) AS to_date
FROM turns
QUALIFY problem IS NOT NULL
