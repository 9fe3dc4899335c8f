-- Looks up members and managers on every day on which a post or a term starts or ends.
WITH days AS (
    SELECT DISTINCT dept_no, unnest([from_date, to_date]) AS day
    FROM (FROM dept_emp UNION ALL FROM dept_manager)
    WHERE from_date < to_date AND dept_no IS NOT NULL
), states AS (
    SELECT *,
        EXISTS (FROM dept_emp WHERE dept_no = days.dept_no AND from_date <= day AND day < to_date) AS staffed,
        (
            SELECT count(DISTINCT emp_no) FROM dept_manager
            WHERE dept_no = days.dept_no AND from_date <= day AND day < to_date
        ) AS managers
    FROM days
), turns AS (
    SELECT dept_no, day,
        CASE WHEN staffed AND managers = 0 THEN 'no_manager' WHEN managers > 1 THEN 'several_managers' END AS problem
    FROM states
    QUALIFY problem IS DISTINCT FROM lag(problem) OVER (PARTITION BY dept_no ORDER BY day)
)
SELECT dept_no, problem, day AS from_date, lead(day) OVER (PARTITION BY dept_no ORDER BY day) AS to_date
FROM turns
QUALIFY problem IS NOT NULL
