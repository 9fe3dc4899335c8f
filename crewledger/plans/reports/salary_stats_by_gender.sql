SELECT round(avg(f)::DECIMAL(30,10), 3)::DECIMAL(20,3) AS avg_salary_f,
    format('{:,.3f}', median(f)) AS median_salary_f,
    round(stddev_samp(f)::DECIMAL(30,10), 3)::DECIMAL(20,3) AS stddev_salary_f,
    round(avg(m)::DECIMAL(30,10), 3)::DECIMAL(20,3) AS avg_salary_m,
    format('{:,.3f}', median(m)) AS median_salary_m,
    round(stddev_samp(m)::DECIMAL(30,10), 3)::DECIMAL(20,3) AS stddev_salary_m
FROM (
    SELECT if(upper(gender) = 'F', salary, NULL) AS f, if(upper(gender) = 'M', salary, NULL) AS m
    FROM {{employee_snapshot}}
)
