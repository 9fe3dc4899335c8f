SELECT dept_no, count(*) AS salary_count,
    avg(salary) AS mean_salary, median(salary) AS median_salary, stddev_samp(salary) AS stddev_salary
FROM {{employee_snapshot}}
WHERE salary IS NOT NULL
GROUP BY dept_no
