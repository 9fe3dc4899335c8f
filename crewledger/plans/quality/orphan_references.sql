WITH mentions AS (
    SELECT 'dept_emp' AS table_name, emp_no, dept_no FROM dept_emp
    UNION ALL SELECT 'dept_manager', emp_no, dept_no FROM dept_manager
    UNION ALL SELECT 'salaries', emp_no, NULL FROM salaries
    UNION ALL SELECT 'titles', emp_no, NULL FROM titles
)
SELECT table_name, 'unknown_employee' AS problem, emp_no, NULL::VARCHAR AS dept_no, count(*) AS row_count
FROM mentions ANTI JOIN employees USING (emp_no)
GROUP BY table_name, emp_no
UNION ALL
SELECT table_name, 'unknown_department', NULL, dept_no, count(*)
FROM mentions ANTI JOIN departments USING (dept_no)
WHERE dept_no IS NOT NULL
GROUP BY table_name, dept_no
UNION ALL
SELECT table_name, 'no_history', emp_no, NULL, 0
FROM (SELECT emp_no, unnest(['dept_emp', 'salaries', 'titles']) AS table_name FROM employees)
ANTI JOIN mentions USING (table_name, emp_no)
