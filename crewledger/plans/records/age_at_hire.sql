SELECT *,
    (hire_date - birth_date)::INTEGER AS age_at_hire_days,
    round((hire_date - birth_date) / 365, 3)::DECIMAL(9,3) AS age_at_hire_years,
    round((hire_date - birth_date) / 365.25, 3)::DECIMAL(9,3) AS age_at_hire_years_365_25
FROM employees
