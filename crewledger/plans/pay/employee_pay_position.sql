SELECT emp_no, dept_no, salary, rank() OVER (peers ORDER BY salary DESC) AS pay_rank,
    (salary - avg(salary) OVER peers) / nullif(stddev_samp(salary) OVER peers, 0) AS z_score,
    100 * (salary - median(salary) OVER peers) / nullif(abs(median(salary) OVER peers), 0) AS pct_vs_median
FROM {{paid_people}}
WHERE salary IS NOT NULL
WINDOW peers AS (PARTITION BY dept_no)
