-- Each employee's department row at their greatest end date; ties go to the later start, then the lower code.
SELECT emp_no, dept_no, from_date, to_date
FROM dept_emp AS post
WHERE to_date = (SELECT max(to_date) FROM dept_emp WHERE emp_no = post.emp_no)
QUALIFY row_number() OVER (PARTITION BY emp_no ORDER BY from_date DESC NULLS LAST, dept_no NULLS LAST) = 1
