WITH stretches AS (
    SELECT emp_no, day, lower(trim(title, ' ')) AS title_group,
        lead(day) OVER career AS next_day, lead(lower(trim(title, ' '))) OVER career AS next_title
    FROM {{states_on_turning_days}}
    WINDOW career AS (PARTITION BY emp_no ORDER BY day)
)
SELECT title_group, gender_group, sum(least(next_day, DATE '2025-01-01') - day) / 365 AS person_years,
    count(*) FILTER (next_title <> title_group AND next_day < '2025-01-01') AS changes,
    100 * changes / person_years AS changes_per_100_years
FROM stretches JOIN {{paid_people}} USING (emp_no)
WHERE title_group IS NOT NULL AND day < '2025-01-01'
GROUP BY title_group, gender_group
