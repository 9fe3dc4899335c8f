WITH people AS (
    SELECT dept_no, lower(trim(title, ' ')) AS title_group, salary, day - hire_date < 730 AS is_recent
    FROM {{states_on_days}} JOIN employees USING (emp_no)
    WHERE day = '2024-12-31' AND dept_no IS NOT NULL AND title IS NOT NULL AND salary IS NOT NULL
), compared AS (
    SELECT *, median(salary) FILTER (is_recent) OVER (PARTITION BY dept_no, title_group) AS recent_median FROM people
)
SELECT dept_no, title_group, recent_median, median(salary) FILTER (NOT is_recent) AS established_median,
    count(*) FILTER (is_recent) AS recent_hires, count(*) FILTER (NOT is_recent) AS established,
    count(*) FILTER (NOT is_recent AND salary < recent_median) AS overtaken,
    100 * (established_median - recent_median) / nullif(abs(recent_median), 0) AS premium_pct
FROM compared
GROUP BY dept_no, title_group, recent_median
HAVING recent_hires > 0 AND established > 0
