SELECT row_number() OVER (ORDER BY salary NULLS FIRST) AS row_position, salary
FROM salaries
QUALIFY row_position - (count(*) OVER () - 1) // 2 IN (1, 2)
