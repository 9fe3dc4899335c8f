SELECT *, count(*) AS copies FROM salaries GROUP BY ALL
