WITH periods AS (
    SELECT emp_no, from_date, to_date FROM dept_emp
    UNION ALL SELECT emp_no, from_date, to_date FROM dept_manager
    UNION ALL SELECT emp_no, from_date, to_date FROM salaries
    UNION ALL SELECT emp_no, from_date, to_date FROM titles
), due AS (
    SELECT emp_no FROM periods
    EXCEPT SELECT emp_no FROM periods WHERE to_date IS NULL OR to_date >= '2015-01-01' OR from_date >= '2015-01-01'
    EXCEPT SELECT emp_no FROM employees WHERE hire_date >= '2015-01-01'
), numbers AS (
    SELECT emp_no, count(*) AS rows_before
    FROM (SELECT emp_no FROM periods UNION ALL SELECT emp_no FROM employees)
    GROUP BY emp_no
)
SELECT emp_no, due.emp_no IS NOT NULL AS erased, rows_before, if(erased, 0, rows_before) AS rows_after
FROM numbers LEFT JOIN due USING (emp_no)
