WITH roles AS (
    SELECT DISTINCT ON (emp_no) emp_no,
        dept_no AS mgr_dept, from_date AS mgr_dept_from_date, to_date AS mgr_dept_to_date
    FROM {{latest_terms}}
    ORDER BY emp_no, dept_no, from_date DESC NULLS LAST
), posts AS (
    SELECT emp_no, dept_no, dept_name, from_date AS dept_from_date, to_date AS dept_to_date
    FROM {{latest_department}} LEFT JOIN departments USING (dept_no)
), pay AS (
    SELECT emp_no, salary, from_date AS salary_from_date, to_date AS salary_to_date FROM {{latest_salary}}
)
SELECT * EXCLUDE (age_at_hire_days, age_at_hire_years_365_25)
FROM {{age_at_hire}}
LEFT JOIN posts USING (emp_no)
LEFT JOIN pay USING (emp_no)
LEFT JOIN roles USING (emp_no)
