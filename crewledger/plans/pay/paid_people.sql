-- Every employee with the groupings and the latest records that the pay analyses use.
SELECT *, if(gender IN ('F', 'f', 'M', 'm'), upper(gender), 'other') AS gender_group,
    year(hire_date)::INTEGER AS hire_year
FROM {{employee_snapshot_with_titles}}
