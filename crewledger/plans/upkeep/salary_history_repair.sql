WITH kept AS (
    SELECT DISTINCT ON (emp_no, from_date) *
    FROM salaries
    WHERE from_date IS NOT NULL AND salary IS NOT NULL
    ORDER BY emp_no, from_date, salary DESC, to_date DESC NULLS LAST
), limited AS (
    SELECT *, lead(from_date, 1, DATE '9999-01-01') OVER (PARTITION BY emp_no ORDER BY from_date) AS latest_end,
        to_date IS NULL OR to_date < from_date OR to_date > latest_end AS repaired
    FROM kept
)
SELECT emp_no, salary, from_date, if(repaired, latest_end, to_date) AS to_date, repaired FROM limited
