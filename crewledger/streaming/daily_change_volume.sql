SELECT changed_at::DATE AS entry_day, count(*) AS changes, count(*) FILTER (is_delete) AS deletions,
    count(*) FILTER (changed_at::DATE - from_date > 30) AS backdated, count(DISTINCT emp_no) AS people
FROM (SELECT DISTINCT * FROM salary_changes)
GROUP BY ALL
