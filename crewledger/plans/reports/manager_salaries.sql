SELECT dept_no AS dept_num, dept_name, format('{:,.3f}', salary::DOUBLE) AS mgr_sal, emp_no AS mgr_emp_no,
    first_name || ' ' || last_name AS mgr_name
FROM {{manager_roster}}
