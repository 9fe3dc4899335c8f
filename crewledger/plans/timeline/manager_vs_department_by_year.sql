WITH years AS (
    SELECT range::INTEGER AS pay_year, make_date(range, 1, 1) AS day FROM range(1995, 2025)
), posts AS (
    SELECT DISTINCT ON (emp_no, pay_year) emp_no, pay_year, dept_no
    FROM dept_emp JOIN years ON from_date <= day AND day < to_date
    ORDER BY emp_no, pay_year, from_date DESC, dept_no NULLS LAST
), pay AS (
    SELECT DISTINCT ON (emp_no, pay_year) emp_no, pay_year, salary
    FROM salaries JOIN years ON from_date <= day AND day < to_date
    ORDER BY emp_no, pay_year, from_date DESC, salary DESC NULLS LAST
), terms AS (
    SELECT * FROM dept_manager JOIN years ON from_date <= day AND day < to_date
), heads AS (
    SELECT DISTINCT ON (pay_year, dept_no) pay_year, dept_no, emp_no AS mgr_emp_no, salary AS mgr_salary
    FROM terms LEFT JOIN pay USING (emp_no, pay_year)
    ORDER BY pay_year, dept_no, from_date DESC, emp_no
), staff AS (
    SELECT pay_year, dept_no, count(*) AS staff_count, avg(salary) AS staff_mean, median(salary) AS staff_median
    FROM posts ANTI JOIN terms USING (emp_no, pay_year) LEFT JOIN pay USING (emp_no, pay_year)
    GROUP BY ALL
)
SELECT *, 100 * (mgr_salary - staff_mean) / nullif(abs(staff_mean), 0) AS pct_vs_mean,
    100 * (mgr_salary - staff_median) / nullif(abs(staff_median), 0) AS pct_vs_median
FROM heads JOIN staff USING (pay_year, dept_no)
