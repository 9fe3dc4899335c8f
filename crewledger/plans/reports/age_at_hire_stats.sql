WITH ages AS {{age_at_hire}}, stats AS (
    SELECT '365' AS days_per_year, avg(age) AS average_age, median(age) AS median_age_01,
        median(age) AS median_age_02, stddev_samp(age) AS stddev_age
    FROM (SELECT age_at_hire_years::DOUBLE AS age FROM ages)
    UNION ALL
    SELECT '365.25', avg(age), median(age), median(age), stddev_samp(age)
    FROM (SELECT age_at_hire_years_365_25::DOUBLE AS age FROM ages)
)
SELECT days_per_year, round(COLUMNS('_age')::DECIMAL(30,10), 3)::DECIMAL(9,3) FROM stats
