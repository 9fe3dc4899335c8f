WITH changes AS (
    SELECT *, row_number() OVER entry AS place,
        lead(change_id) OVER entry AS ended_by, lead(changed_at) OVER entry AS recorded_to
    FROM (SELECT DISTINCT * FROM salary_changes)
    WINDOW entry AS (PARTITION BY emp_no, from_date ORDER BY changed_at, change_id)
)
SELECT emp_no, salary, from_date, to_date, change_id, changed_at AS recorded_from, ended_by, recorded_to
FROM changes
WHERE NOT is_delete
UNION ALL
SELECT emp_no, salaries.salary, from_date, salaries.to_date, NULL, NULL, change_id, changed_at
FROM salaries LEFT JOIN (SELECT * FROM changes WHERE place = 1) USING (emp_no, from_date)
