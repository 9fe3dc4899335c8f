SELECT dept_no,
    CASE WHEN dept_to_date IS NULL THEN 'unknown' WHEN dept_to_date > '2024-12-31' THEN 'active' ELSE 'left' END
        AS status,
    count(*) AS headcount, count(salary) AS salary_count,
    avg(salary) AS mean_salary, median(salary) AS median_salary, stddev_samp(salary) AS stddev_salary
FROM {{paid_people}}
GROUP BY ALL
