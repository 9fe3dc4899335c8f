SELECT DISTINCT change_id, emp_no, change.from_date, change.salary, latest.salary AS baseline,
    100 * (change.salary::DOUBLE - latest.salary) / abs(latest.salary::DOUBLE) AS pct_change
FROM salary_changes AS change JOIN {{latest_salary}} AS latest USING (emp_no)
WHERE NOT is_delete AND latest.salary <> 0 AND change.from_date >= latest.from_date
    AND 5 * abs(change.salary::BIGINT - latest.salary) > abs(latest.salary::BIGINT)
