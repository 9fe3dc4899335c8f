WITH first_pay AS (
    SELECT DISTINCT ON (emp_no) emp_no, salary AS starting_salary
    FROM salaries
    WHERE from_date IS NOT NULL
    ORDER BY emp_no, from_date, salary DESC NULLS LAST
)
SELECT hire_year, gender_group, count(*) AS hires,
    avg(age_at_hire_years) AS mean_age, median(age_at_hire_years::DOUBLE) AS median_age,
    avg(starting_salary) AS mean_starting_salary, median(starting_salary) AS median_starting_salary
FROM {{paid_people}} LEFT JOIN first_pay USING (emp_no)
GROUP BY ALL
