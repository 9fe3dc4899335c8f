SELECT dept_no, count(f) AS women, count(m) AS men,
    avg(f) AS mean_f, avg(m) AS mean_m, median(f) AS median_f, median(m) AS median_m,
    100 * (mean_f - mean_m) / nullif(abs(mean_m), 0) AS mean_gap_pct,
    100 * (median_f - median_m) / nullif(abs(median_m), 0) AS median_gap_pct
FROM (
    SELECT dept_no, if(gender_group = 'F', salary, NULL) AS f, if(gender_group = 'M', salary, NULL) AS m
    FROM {{paid_people}}
)
GROUP BY dept_no
