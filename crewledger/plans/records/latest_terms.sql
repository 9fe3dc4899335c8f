-- The managers' terms that end on their department's last end date.
SELECT emp_no, dept_no, from_date, to_date
FROM dept_manager
WHERE dept_no IS NOT NULL
QUALIFY to_date = max(to_date) OVER (PARTITION BY dept_no)
