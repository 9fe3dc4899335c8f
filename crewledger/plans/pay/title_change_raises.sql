WITH changes AS (
    SELECT emp_no, from_date AS day, min(title) AS new_title,
        lag(min(title)) OVER (PARTITION BY emp_no ORDER BY from_date) AS old_title
    FROM titles
    WHERE from_date IS NOT NULL AND title IS NOT NULL
    GROUP BY emp_no, from_date
    QUALIFY old_title <> new_title
), pay AS (
    SELECT DISTINCT ON (emp_no, day) emp_no, day, salary::DOUBLE AS salary
    FROM (SELECT emp_no, unnest([day - 1, day]) AS day FROM changes) JOIN salaries USING (emp_no)
    WHERE from_date <= day AND day < to_date
    ORDER BY emp_no, day, from_date DESC, salary DESC NULLS LAST
), raises AS (
    SELECT old_title, new_title, 100 * (later.salary - earlier.salary) / nullif(abs(earlier.salary), 0) AS raise_pct
    FROM changes
    LEFT JOIN pay AS earlier ON earlier.emp_no = changes.emp_no AND earlier.day = changes.day - 1
    LEFT JOIN pay AS later ON later.emp_no = changes.emp_no AND later.day = changes.day
)
SELECT old_title, new_title, count(*) AS changes, count(raise_pct) AS priced,
    avg(raise_pct) AS mean_raise_pct, median(raise_pct) AS median_raise_pct
FROM raises
GROUP BY ALL
