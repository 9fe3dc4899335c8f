SELECT year(from_date)::INTEGER AS from_year, count(*) AS row_count, count(salary) AS salary_count,
    avg(salary) AS mean_salary, median(salary) AS median_salary, stddev_samp(salary) AS stddev_salary
FROM salaries
GROUP BY ALL
