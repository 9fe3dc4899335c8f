SELECT dept_no, rank() OVER (PARTITION BY dept_no ORDER BY salary DESC) AS pay_rank, emp_no,
    first_name || ' ' || last_name AS full_name, salary
FROM {{paid_people}}
WHERE salary IS NOT NULL AND dept_no IS NOT NULL
QUALIFY pay_rank <= 10
