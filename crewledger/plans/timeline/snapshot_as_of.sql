SELECT emp_no, dept_no, dept_name, title, salary,
    emp_no IN (SELECT emp_no FROM dept_manager WHERE from_date <= '2020-01-01' AND to_date > '2020-01-01') AS is_manager
FROM {{states_on_days}} LEFT JOIN departments USING (dept_no)
WHERE day = '2020-01-01'
