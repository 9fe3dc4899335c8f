SELECT emp_no, min(emp_no) OVER person AS first_emp_no, count(*) OVER person AS group_size
FROM employees
WHERE birth_date IS NOT NULL AND trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> ''
WINDOW person AS (PARTITION BY birth_date, lower(trim(first_name, ' ')), lower(trim(last_name, ' ')))
QUALIFY group_size > 1
