SELECT '' AS caption, emp_no AS employee_number, first_name AS given_name, last_name AS family_name,
    hire_date AS hired_on
FROM employees
WHERE upper(gender) = 'F'
