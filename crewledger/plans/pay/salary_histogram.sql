SELECT gender_group, (5000 * floor(salary / 5000))::BIGINT AS band_start, count(*) AS headcount,
    count(*) / sum(count(*)) OVER (PARTITION BY gender_group) AS share,
    sum(count(*)) OVER (PARTITION BY gender_group ORDER BY band_start) / sum(count(*)) OVER (PARTITION BY gender_group)
        AS cumulative_share
FROM {{paid_people}}
WHERE salary IS NOT NULL
GROUP BY gender_group, band_start
