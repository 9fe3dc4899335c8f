-- The latest terms, and a row of nulls for each department, the null one included, that has none.
SELECT * FROM {{latest_terms}}
UNION ALL
SELECT NULL, NULL, NULL, NULL
FROM dept_manager
GROUP BY dept_no
HAVING dept_no IS NULL OR count(to_date) = 0
