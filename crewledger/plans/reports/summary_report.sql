WITH ages AS {{age_at_hire}}, pay AS {{latest_salary}}, measures AS (
    SELECT 1 AS line, age_at_hire_years::DOUBLE AS value FROM ages
    UNION ALL SELECT 2, age_at_hire_years_365_25 FROM ages
    UNION ALL SELECT 3, salary FROM pay
    UNION ALL SELECT CASE upper(gender) WHEN 'F' THEN 4 WHEN 'M' THEN 5 END, salary FROM pay JOIN ages USING (emp_no)
), stats AS (
    SELECT line, avg(value) AS avg_formatted_value, median(value) AS median_formatted_value,
        stddev_samp(value) AS stddev_formatted_value
    FROM measures
    GROUP BY line
), labels(line, exercise, exercise_desc, pattern) AS (
    -- The section number, description and number format of each line.
    VALUES (1, '2.4.a.i', 'Age at Hire Date using 365', '{:.3f}'),
        (2, '2.4.a.i', 'Age at Hire Date using 365.25', '{:.3f}'),
        (3, '2.4.a.ii', 'Salaries', '${:,.3f}'),
        (4, '2.4.a.iii', 'Salaries:  Female', '${:,.3f}'),
        (5, '2.4.a.iii', 'Salaries:  Male', '${:,.3f}')
)
SELECT exercise, exercise_desc, format(pattern, round(COLUMNS('_formatted_value')::DECIMAL(30,10), 3))
FROM labels LEFT JOIN stats USING (line)
