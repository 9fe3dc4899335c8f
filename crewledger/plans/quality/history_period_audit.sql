WITH distinct_rows AS (
    SELECT 'dept_emp' AS table_name, emp_no, from_date, to_date, count(*) AS copies
    FROM dept_emp GROUP BY emp_no, dept_no, from_date, to_date
    UNION ALL
    SELECT 'salaries', emp_no, from_date, to_date, count(*) FROM salaries GROUP BY emp_no, salary, from_date, to_date
    UNION ALL
    SELECT 'titles', emp_no, from_date, to_date, count(*) FROM titles GROUP BY emp_no, title, from_date, to_date
), compared AS (
    SELECT *, max(if(from_date < to_date, to_date, NULL)) OVER (
        PARTITION BY table_name, emp_no ORDER BY from_date, to_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach
    FROM distinct_rows
)
SELECT table_name, emp_no, sum(copies - 1)::BIGINT AS repeats,
    count(*) FILTER (from_date IS NULL OR to_date IS NULL) AS undated,
    count(*) FILTER (to_date < from_date) AS reversed,
    count(*) FILTER (from_date < to_date AND from_date > reach) AS gaps,
    count(*) FILTER (from_date < to_date AND from_date < reach) AS "overlaps"
FROM compared
GROUP BY table_name, emp_no
HAVING repeats + undated + reversed + gaps + "overlaps" > 0
