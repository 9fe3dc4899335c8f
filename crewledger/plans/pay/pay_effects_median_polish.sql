-- Carries both effects on every employee's row, and renews them five times.
WITH RECURSIVE polish(pass, dept_no, title, salary, dept_effect, title_effect) AS (
    SELECT 0, dept_no, title, salary::DOUBLE, 0::DOUBLE, 0::DOUBLE
    FROM {{paid_people}}
    WHERE dept_no IS NOT NULL AND title IS NOT NULL AND salary IS NOT NULL
    UNION ALL
    SELECT pass + 1, dept_no, title, salary, renewed, median(salary - renewed) OVER (PARTITION BY title)
    FROM (SELECT *, median(salary - title_effect) OVER (PARTITION BY dept_no) AS renewed FROM polish WHERE pass < 5)
)
SELECT 'department' AS factor, dept_no AS factor_value, count(*) AS headcount, max(dept_effect) AS effect
FROM polish WHERE pass = 5 GROUP BY dept_no
UNION ALL
SELECT 'title', title, count(*), max(title_effect) FROM polish WHERE pass = 5 GROUP BY title
