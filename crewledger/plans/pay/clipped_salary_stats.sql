WITH RECURSIVE clipping(dept_no, total, rounds, amounts) AS (
    SELECT dept_no, count(*), 0, list(salary) FROM {{paid_people}} WHERE salary IS NOT NULL GROUP BY dept_no
    UNION ALL
    SELECT dept_no, total, rounds + 1, list(salary) FILTER (abs(salary - mean) <= 3 * deviation)
    FROM (
        SELECT dept_no, total, rounds, salary,
            avg(salary) OVER peers AS mean, stddev_samp(salary) OVER peers AS deviation
        FROM (SELECT dept_no, total, rounds, unnest(amounts) AS salary FROM clipping)
        WINDOW peers AS (PARTITION BY dept_no)
    )
    GROUP BY dept_no, total, rounds
    HAVING bool_or(abs(salary - mean) > 3 * deviation)
)
SELECT dept_no, len(amounts) AS kept, total - len(amounts) AS removed, rounds,
    list_avg(amounts) AS mean_salary, list_stddev_samp(amounts) AS stddev_salary
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY dept_no)
