SELECT *,
    format('${:,}', salary) AS yearly_text,
    format('${:,.2f}', round((salary / 12)::DECIMAL(30,6), 2)) AS monthly_text,
    format('{:,.2f}%', round(salary * 0.001, 2)) AS level_text,
    format('{:,.1f}%', round(((to_date - from_date) / 365)::DECIMAL(20,10) * 100, 1)) AS period_text
FROM salaries
