-- Each number's prevailing post, title and salary on every day on which one of its periods starts or ends.
WITH days AS (
    SELECT DISTINCT emp_no, unnest([from_date, to_date]) AS day
    FROM (FROM dept_emp UNION ALL BY NAME FROM titles UNION ALL BY NAME FROM salaries)
    WHERE from_date < to_date
), posts AS (
    SELECT DISTINCT ON (emp_no, day) emp_no, day, true AS present, dept_no
    FROM days JOIN dept_emp USING (emp_no)
    WHERE from_date <= day AND day < to_date
    ORDER BY emp_no, day, from_date DESC, dept_no NULLS LAST
), held AS (
    SELECT DISTINCT ON (emp_no, day) emp_no, day, title
    FROM days JOIN titles USING (emp_no)
    WHERE from_date <= day AND day < to_date
    ORDER BY emp_no, day, from_date DESC, title NULLS LAST
), pay AS (
    SELECT DISTINCT ON (emp_no, day) emp_no, day, salary
    FROM days JOIN salaries USING (emp_no)
    WHERE from_date <= day AND day < to_date
    ORDER BY emp_no, day, from_date DESC, salary DESC NULLS LAST
)
FROM days LEFT JOIN posts USING (emp_no, day) LEFT JOIN held USING (emp_no, day) LEFT JOIN pay USING (emp_no, day)
