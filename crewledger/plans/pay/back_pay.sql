WITH histories AS (
    SELECT DISTINCT *, true AS is_old FROM salaries
    UNION ALL SELECT DISTINCT *, false FROM {{salary_changes_merge}}
), years AS (
    SELECT *, unnest(range(year(from_date), 2025))::INTEGER AS pay_year
    FROM histories
    WHERE salary IS NOT NULL AND from_date < to_date
), earnings AS (
    SELECT *, salary::HUGEINT * greatest(
        0, least(to_date, make_date(pay_year + 1, 1, 1)) - greatest(from_date, make_date(pay_year, 1, 1))
    ) AS salary_days
    FROM years
), totals AS (
    SELECT emp_no, pay_year, sum(if(is_old, salary_days, 0)) AS paid, sum(if(is_old, 0, salary_days)) AS due,
        due - paid AS back_pay
    FROM earnings
    GROUP BY emp_no, pay_year
)
SELECT emp_no, pay_year, (round(COLUMNS('^(paid|due|back_pay)$') * 100 / 365)::BIGINT * 0.01)::DECIMAL(20, 2) AS '\1'
FROM totals
WHERE paid <> due
