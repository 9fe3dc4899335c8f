WITH states AS {{states_on_days}}
SELECT emp_no,
    CASE WHEN was.day IS NULL THEN 'joined' WHEN now.day IS NULL THEN 'left' ELSE 'changed' END AS change_kind,
    was.dept_no AS old_dept_no, now.dept_no AS new_dept_no, was.title AS old_title, now.title AS new_title,
    was.salary AS old_salary, now.salary AS new_salary
FROM (FROM states WHERE day = '2024-01-01') AS was
FULL JOIN (FROM states WHERE day = '2024-07-01') AS now USING (emp_no)
WHERE was.day IS NULL OR now.day IS NULL OR was.dept_no IS DISTINCT FROM now.dept_no
    OR was.title IS DISTINCT FROM now.title OR was.salary IS DISTINCT FROM now.salary
