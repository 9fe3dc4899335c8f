-- Each employee's title row at their greatest end date; ties go to the later start, then the lower title.
SELECT emp_no, title, from_date, to_date
FROM titles AS held
WHERE to_date = (SELECT max(to_date) FROM titles WHERE emp_no = held.emp_no)
QUALIFY row_number() OVER (PARTITION BY emp_no ORDER BY from_date DESC NULLS LAST, title NULLS LAST) = 1
