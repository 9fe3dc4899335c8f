SELECT emp_no, dept_no, salary,
    greatest(pay.from_date, post.from_date) AS from_date, least(pay.to_date, post.to_date) AS to_date
FROM (SELECT DISTINCT * FROM salaries WHERE from_date < to_date) AS pay
JOIN (SELECT DISTINCT * FROM dept_emp WHERE from_date < to_date) AS post USING (emp_no)
WHERE pay.from_date < post.to_date AND post.from_date < pay.to_date
