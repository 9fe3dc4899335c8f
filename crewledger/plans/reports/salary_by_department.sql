WITH stats AS (
    SELECT dept_no, dept_name,
        avg(salary) AS dept_avg, median(salary) AS dept_median, stddev_samp(salary) AS dept_stddev
    FROM {{employee_snapshot}}
    GROUP BY ALL
)
SELECT dept_no AS dept_num, dept_name, format('${:,.3f}', round(COLUMNS('avg|median|stddev')::DECIMAL(30,10), 3))
FROM stats
