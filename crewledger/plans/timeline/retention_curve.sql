WITH people AS (
    SELECT year(hire_date)::INTEGER AS hire_year, max(to_date) < '2025-01-01' AS has_left,
        floor((least(max(to_date), DATE '2025-01-01') - hire_date) / 365)::INTEGER AS service_year
    FROM employees JOIN dept_emp USING (emp_no)
    WHERE to_date IS NOT NULL
    GROUP BY emp_no, hire_date
), steps AS (
    SELECT hire_year, service_year, count(*) AS people, count(*) FILTER (has_left) AS leavers
    FROM people
    WHERE service_year >= 0
    GROUP BY ALL
), risks AS (
    SELECT hire_year, service_year,
        (SELECT sum(people) FROM steps WHERE hire_year = step.hire_year AND service_year >= step.service_year)::BIGINT
            AS at_risk,
        leavers
    FROM steps AS step
)
SELECT *, product(1 - leavers / at_risk) OVER (PARTITION BY hire_year ORDER BY service_year) AS retained FROM risks
