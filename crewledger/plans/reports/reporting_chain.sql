-- Walks up from every employee one boss at a time.
WITH RECURSIVE bosses AS (
    SELECT post.emp_no, head.emp_no AS boss
    FROM {{latest_department}} AS post
    JOIN {{department_heads}} AS head ON head.dept_no = post.dept_no AND head.emp_no <> post.emp_no
), walks(emp_no, path) AS (
    SELECT emp_no, [emp_no] FROM employees
    UNION ALL
    SELECT walks.emp_no, list_append(path, boss)
    FROM walks JOIN bosses ON bosses.emp_no = path[-1]
    WHERE NOT list_contains(path, boss)
), chains AS (
    SELECT emp_no, (arg_max(path, len(path)))[2:] AS chain FROM walks GROUP BY emp_no
), below AS (
    SELECT emp_no, count(*) AS people FROM (SELECT unnest(chain) AS emp_no FROM chains) GROUP BY emp_no
)
SELECT emp_no, chain[1] AS boss_emp_no, chain[-1] AS top_emp_no, len(chain)::INTEGER AS chain_length,
    coalesce(people, 0) AS people_below
FROM chains LEFT JOIN below USING (emp_no)
