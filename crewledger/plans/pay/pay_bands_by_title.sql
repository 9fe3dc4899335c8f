SELECT lower(trim(title, ' ')) AS title_group, count(*) AS salary_count,
    quantile_cont(salary, 0.10) AS p10, quantile_cont(salary, 0.25) AS p25, quantile_cont(salary, 0.50) AS p50,
    quantile_cont(salary, 0.75) AS p75, quantile_cont(salary, 0.90) AS p90
FROM {{paid_people}}
WHERE salary IS NOT NULL
GROUP BY ALL
