WITH posts AS (
    SELECT emp_no, from_date, min(dept_no) AS dept_no
    FROM dept_emp
    WHERE from_date IS NOT NULL AND dept_no IS NOT NULL
    GROUP BY ALL
)
SELECT earlier.dept_no AS from_dept, post.dept_no AS to_dept, count(*) AS transfers,
    count(DISTINCT post.emp_no) AS people, median(post.from_date - earlier.from_date) AS median_days
FROM posts AS post
ASOF LEFT JOIN posts AS earlier ON post.emp_no = earlier.emp_no AND post.from_date > earlier.from_date
GROUP BY ALL
HAVING from_dept <> to_dept
