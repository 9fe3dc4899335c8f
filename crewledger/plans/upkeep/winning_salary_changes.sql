SELECT DISTINCT ON (emp_no, from_date) emp_no, from_date, change_id, salary, to_date, is_delete, changed_at
FROM salary_changes
ORDER BY emp_no, from_date, changed_at DESC, change_id DESC
