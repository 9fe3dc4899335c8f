-- One manager per department, among the latest ones who are employees.
SELECT dept_no, emp_no
FROM {{latest_terms}}
WHERE emp_no IN (SELECT emp_no FROM employees)
QUALIFY row_number() OVER (PARTITION BY dept_no ORDER BY from_date DESC NULLS LAST, emp_no) = 1
