SELECT emp_no, birth_date, first_name, last_name, gender, hire_date, age_at_hire_years,
    title, from_date AS title_from_date, to_date AS title_to_date, COLUMNS('^(dept_|salary|mgr_)')
FROM {{employee_snapshot}} LEFT JOIN {{latest_title}} USING (emp_no)
