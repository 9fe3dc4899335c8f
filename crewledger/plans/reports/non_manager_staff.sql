SELECT emp_no, first_name, last_name, emp_no IN (SELECT emp_no FROM dept_manager) AS was_manager
FROM employees
WHERE emp_no NOT IN (SELECT emp_no FROM {{latest_terms}})
