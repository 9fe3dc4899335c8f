WITH ranked AS (
    SELECT dept_no, salary::HUGEINT AS salary, count(*) OVER (PARTITION BY dept_no) AS n,
        row_number() OVER (PARTITION BY dept_no ORDER BY salary) AS place
    FROM {{paid_people}}
    WHERE salary > 0
)
SELECT dept_no, n AS salary_count, sum((2 * place - n - 1) * salary) / (n * sum(salary)) AS gini,
    sum(salary) FILTER (n - place < ceil(n / 10)) / sum(salary) AS top_tenth_share
FROM ranked
GROUP BY dept_no, n
