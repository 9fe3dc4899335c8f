SELECT * EXCLUDE (birth_date, age_at_hire_years) FROM {{employee_snapshot}} WHERE mgr_dept IS NOT NULL ORDER BY mgr_dept
