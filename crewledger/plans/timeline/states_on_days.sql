-- Who was present on each of the days that the jobs look at by default, with that day's department, title and salary.
WITH days(day) AS (
    VALUES (DATE '2020-01-01'), (DATE '2024-01-01'), (DATE '2024-07-01'), (DATE '2024-12-31')
), posts AS (
    SELECT DISTINCT ON (emp_no, day) emp_no, day, dept_no
    FROM dept_emp JOIN days ON from_date <= day AND day < to_date
    ORDER BY emp_no, day, from_date DESC, dept_no NULLS LAST
), held AS (
    SELECT DISTINCT ON (emp_no, day) emp_no, day, title
    FROM titles JOIN days ON from_date <= day AND day < to_date
    ORDER BY emp_no, day, from_date DESC, title NULLS LAST
), pay AS (
    SELECT DISTINCT ON (emp_no, day) emp_no, day, salary
    FROM salaries JOIN days ON from_date <= day AND day < to_date
    ORDER BY emp_no, day, from_date DESC, salary DESC NULLS LAST
)
SELECT *
FROM posts SEMI JOIN employees USING (emp_no) LEFT JOIN held USING (emp_no, day) LEFT JOIN pay USING (emp_no, day)
