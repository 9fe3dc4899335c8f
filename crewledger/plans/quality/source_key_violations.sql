WITH keys AS (
    SELECT 'employees' AS table_name, emp_no, emp_no IS NULL AS incomplete FROM employees
    UNION ALL BY NAME
    SELECT 'departments' AS table_name, dept_no, dept_no IS NULL AS incomplete FROM departments
    UNION ALL BY NAME
    SELECT 'dept_emp' AS table_name, emp_no, dept_no, emp_no IS NULL OR dept_no IS NULL AS incomplete FROM dept_emp
    UNION ALL BY NAME
    SELECT 'dept_manager' AS table_name, emp_no, dept_no, emp_no IS NULL OR dept_no IS NULL AS incomplete
    FROM dept_manager
    UNION ALL BY NAME
    SELECT 'salaries' AS table_name, emp_no, from_date, emp_no IS NULL OR from_date IS NULL AS incomplete FROM salaries
    UNION ALL BY NAME
    SELECT 'titles' AS table_name, emp_no, title, from_date,
        emp_no IS NULL OR title IS NULL OR from_date IS NULL AS incomplete
    FROM titles
)
SELECT table_name, emp_no, dept_no, title, from_date, if(incomplete, 'null_key', 'repeated_key') AS problem,
    count(*) AS row_count
FROM keys
GROUP BY table_name, emp_no, dept_no, title, from_date, incomplete
HAVING incomplete OR count(*) > 1
