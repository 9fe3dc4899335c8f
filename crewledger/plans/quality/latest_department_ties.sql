SELECT *, count(*) OVER employee AS tied_rows, count(DISTINCT dept_no) OVER employee AS tied_departments
FROM (SELECT * FROM dept_emp QUALIFY to_date = max(to_date) OVER (PARTITION BY emp_no))
WINDOW employee AS (PARTITION BY emp_no)
