WITH extracts AS (
    SELECT 'employees' AS table_name, emp_no, [emp_no::VARCHAR] AS key FROM employees
    UNION ALL BY NAME SELECT 'departments' AS table_name, dept_no, [dept_no] AS key FROM departments
    UNION ALL BY NAME SELECT 'dept_emp' AS table_name, *, [emp_no::VARCHAR, dept_no] AS key FROM dept_emp
    UNION ALL BY NAME SELECT 'dept_manager' AS table_name, *, [emp_no::VARCHAR, dept_no] AS key FROM dept_manager
    UNION ALL BY NAME SELECT 'salaries' AS table_name, *, [emp_no::VARCHAR, from_date::VARCHAR] AS key FROM salaries
    UNION ALL BY NAME SELECT 'titles' AS table_name, *, [emp_no::VARCHAR, title, from_date::VARCHAR] AS key FROM titles
)
SELECT table_name,
    CASE
        WHEN list_count(key) < len(key) THEN 'null_key'
        WHEN row_number() OVER preference = 1 THEN 'loaded'
        ELSE 'repeated_key'
    END AS outcome,
    emp_no, dept_no, title, salary, from_date, to_date
FROM extracts
WINDOW preference AS (
    PARTITION BY table_name, key ORDER BY to_date DESC NULLS LAST, from_date DESC NULLS LAST, salary DESC NULLS LAST
)
