WITH states AS (
    SELECT emp_no, day, dept_no, coalesce(salary, 0)::BIGINT AS pay FROM {{states_on_days}}
), was AS (
    FROM states WHERE day = '2024-01-01'
), now AS (
    FROM states WHERE day = '2024-12-31'
), stayers AS (
    SELECT was.dept_no AS old_dept, now.dept_no AS new_dept, was.pay AS old_pay, now.pay AS new_pay
    FROM was JOIN now USING (emp_no)
), entries(dept_no, kind, amount) AS (
    SELECT dept_no, 'opening', pay FROM was
    UNION ALL SELECT dept_no, 'joiners', pay FROM now ANTI JOIN was USING (emp_no)
    UNION ALL SELECT dept_no, 'leavers', -pay FROM was ANTI JOIN now USING (emp_no)
    UNION ALL SELECT new_dept, 'in', old_pay FROM stayers WHERE old_dept IS DISTINCT FROM new_dept
    UNION ALL SELECT old_dept, 'out', -old_pay FROM stayers WHERE old_dept IS DISTINCT FROM new_dept
    UNION ALL SELECT new_dept, 'pay', new_pay - old_pay FROM stayers
    UNION ALL SELECT dept_no, 'closing', pay FROM now
)
SELECT dept_no,
    sum(if(kind = 'opening', amount, 0))::BIGINT AS opening,
    sum(if(kind = 'joiners', amount, 0))::BIGINT AS joiners,
    sum(if(kind = 'leavers', amount, 0))::BIGINT AS leavers,
    sum(if(kind = 'in', amount, 0))::BIGINT AS transfers_in,
    sum(if(kind = 'out', amount, 0))::BIGINT AS transfers_out,
    sum(if(kind = 'pay', amount, 0))::BIGINT AS pay_changes,
    sum(if(kind = 'closing', amount, 0))::BIGINT AS closing
FROM entries
GROUP BY dept_no
