SELECT round(avg(salary)::DECIMAL(30,10), 3)::DECIMAL(20,3) AS avg_salary_all,
    format('{:,.3f}', median(salary)) AS median_salary_all_option1,
    format('{:,.3f}', median(salary)) AS median_salary_all_option2,
    round(stddev_samp(salary)::DECIMAL(30,10), 3)::DECIMAL(20,3) AS stddev_salary_all
FROM {{latest_salary}}
