SELECT * FROM salaries ANTI JOIN salary_changes USING (emp_no, from_date)
UNION ALL
SELECT emp_no, salary, from_date, to_date FROM {{winning_salary_changes}} WHERE NOT is_delete
