SELECT grouping(dept_no, gender_group, hire_year)::INTEGER AS totalled, dept_no, gender_group, hire_year,
    count(*) AS headcount, count(salary) AS salary_count,
    avg(salary) AS mean_salary, median(salary) AS median_salary, stddev_samp(salary) AS stddev_salary
FROM {{paid_people}}
GROUP BY CUBE (dept_no, gender_group, hire_year)
HAVING count(*) > 0
