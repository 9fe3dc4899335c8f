WITH people AS {{employee_snapshot}}, staff AS (
    SELECT dept_no, dept_name, avg(salary) AS a, median(salary) AS d FROM people WHERE mgr_dept IS NULL GROUP BY ALL
), heads AS (
    SELECT head.dept_no, emp_no AS dept_mgr_emp_no, first_name || ' ' || last_name AS dept_mgr_name, salary::DOUBLE AS m
    FROM {{department_heads}} AS head JOIN people USING (emp_no)
), figures AS (
    SELECT dept_no, dept_name, dept_mgr_name, dept_mgr_emp_no, a AS dept_avg, d AS dept_median, m AS dept_mgr_salary,
        abs(200 * (a - m) / nullif(a + m, 0)) AS avg_pct_diff,
        abs(200 * (d - m) / nullif(d + m, 0)) AS median_pct_diff,
        100 * (m - a) / nullif(abs(a), 0) AS avg_pct_change_by_mgr,
        100 * (a - m) / nullif(abs(m), 0) AS avg_pct_change_by_dept,
        100 * (m - d) / nullif(abs(d), 0) AS median_pct_change_by_mgr,
        100 * (d - m) / nullif(abs(m), 0) AS median_pct_change_by_dept
    FROM staff JOIN heads USING (dept_no)
)
SELECT dept_no AS dept_num, dept_name,
    format('${:,.3f}', round(COLUMNS('^dept_(avg|median|mgr_salary)$')::DECIMAL(30,10), 3)),
    dept_mgr_name, dept_mgr_emp_no,
    format('{:,.3f}%', round(COLUMNS('_pct_')::DECIMAL(30,10), 3))
FROM figures
ORDER BY dept_num
