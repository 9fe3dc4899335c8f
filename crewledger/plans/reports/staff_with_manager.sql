WITH people AS {{employee_snapshot}}, pairs AS (
    SELECT member.emp_no, member.dept_no, member.salary, manager.emp_no AS mgr_emp_no, manager.salary AS mgr_salary
    FROM people AS member
    JOIN {{department_heads}} AS head ON head.dept_no = member.dept_no AND head.emp_no <> member.emp_no
    JOIN people AS manager ON manager.emp_no = head.emp_no
)
SELECT *,
    100 * abs((salary::DOUBLE - mgr_salary) / nullif((salary::DOUBLE + mgr_salary) / 2, 0)) AS pct_diff,
    100 * (salary::DOUBLE - mgr_salary) / nullif(abs(mgr_salary::DOUBLE), 0) AS pct_change,
    salary > mgr_salary AS earns_more
FROM pairs
