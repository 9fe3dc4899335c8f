WITH numbers AS (
    SELECT 'latest_department' AS table_name, list(emp_no) AS numbers FROM {{latest_department}}
    UNION ALL SELECT 'latest_manager', list(emp_no) FROM {{latest_manager}}
    UNION ALL SELECT 'latest_salary', list(emp_no) FROM {{latest_salary}}
    UNION ALL SELECT 'age_at_hire', list(emp_no) FROM {{age_at_hire}}
    UNION ALL SELECT 'employee_snapshot', list(emp_no) FROM {{employee_snapshot}}
)
SELECT table_name, coalesce(len(numbers), 0) AS row_count,
    coalesce(len(numbers), 0) - (
        SELECT count(emp_no)
        FROM (SELECT emp_no FROM unnest(numbers) AS stored(emp_no) GROUP BY emp_no HAVING count(*) = 1)
    ) AS bad_key_rows
FROM numbers
UNION ALL SELECT 'statement_file_load', count(*), NULL FROM {{statement_file_load}}
UNION ALL SELECT 'age_at_hire_stats', count(*), NULL FROM {{age_at_hire_stats}}
UNION ALL SELECT 'salary_stats', count(*), NULL FROM {{salary_stats}}
UNION ALL SELECT 'salary_stats_by_gender', count(*), NULL FROM {{salary_stats_by_gender}}
UNION ALL SELECT 'summary_report', count(*), NULL FROM {{summary_report}}
UNION ALL SELECT 'salary_by_department', count(*), NULL FROM {{salary_by_department}}
UNION ALL SELECT 'manager_vs_department', count(*), NULL FROM {{manager_vs_department}}
